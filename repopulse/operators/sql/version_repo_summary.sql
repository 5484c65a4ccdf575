-- Greatest package id, platform, version count and update time per repository with releases.
SELECT repository_id, max(id) AS project_id, max(platform) AS platform, max(versions_count) AS versions_count,
       max(updated_at) AS updated_at
FROM packages
WHERE repository_id IS NOT NULL AND id IN (SELECT project_id FROM releases)
GROUP BY repository_id
