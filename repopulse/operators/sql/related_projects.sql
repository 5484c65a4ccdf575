-- Per repository, the five others with the most contributors in common.
WITH members AS (SELECT DISTINCT full_name, contributor_id FROM contributor_commits WHERE contributor_id IS NOT NULL),
shared AS (
  SELECT a.full_name, b.full_name AS related_name, count(*) AS shared_contributors
  FROM members a JOIN members b ON a.contributor_id = b.contributor_id AND a.full_name <> b.full_name GROUP BY ALL)
SELECT full_name, related_name,
       CAST(row_number() OVER (PARTITION BY full_name ORDER BY shared_contributors DESC, related_name) AS INTEGER) AS position,
       shared_contributors
FROM shared QUALIFY position <= 5
