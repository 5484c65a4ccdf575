-- Julia package uuid to the repository path in its URL.
SELECT package_uuid, id AS project_id,
  CASE WHEN contains(repository_url, '.com/') THEN
    split_part(split_part(repository_url, '.com/', len(string_split(repository_url, '.com/'))), '.git', 1) END AS repo
FROM packages WHERE platform = 'Julia' AND package_uuid IS NOT NULL
