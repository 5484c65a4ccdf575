-- 1 when a white-space token of the lower-cased README is a governance keyword.
WITH rd AS (
  SELECT full_name, arg_max_null(content, (fetched_at, length(content), content)) AS readme
  FROM repo_files WHERE path = 'README.md' GROUP BY full_name),
rr AS (SELECT r.id, r.full_name, coalesce(rd.readme, '') AS readme FROM repositories r LEFT JOIN rd USING (full_name))
SELECT id, CASE WHEN len(list_intersect(regexp_split_to_array(lower(readme), '\s+'),
       ['charter', 'committee', 'council', 'governance', 'maintainers', 'steering', 'vote'])) > 0 THEN 1 ELSE 0 END
       AS governance
FROM rr
