-- Root README.md text per repository as last fetched, '' when absent.
WITH rd AS (
  SELECT full_name, arg_max_null(content, (fetched_at, length(content), content)) AS readme
  FROM repo_files WHERE path = 'README.md' GROUP BY full_name),
rr AS (SELECT r.id, r.full_name, coalesce(rd.readme, '') AS readme FROM repositories r LEFT JOIN rd USING (full_name))
SELECT id, full_name, readme FROM rr
