-- Recently pushed repositories with packages, ranked by stars plus contributions.
WITH a AS (
  SELECT id AS repository_id, full_name, host_type, pushed_at, stargazers_count, contributions_count,
         stargazers_count + contributions_count AS star_contrib
  FROM repositories r
  WHERE pushed_at > TIMESTAMPTZ '2024-06-30 23:59:59+00' - INTERVAL 1460 DAY
    AND pushed_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
    AND EXISTS (SELECT 1 FROM packages p WHERE p.repository_id = r.id))
SELECT *, CAST(row_number() OVER (ORDER BY star_contrib DESC NULLS LAST, repository_id) AS INTEGER) AS rank FROM a
