-- 0-20 points for homepage, contributing guide, README and governance mention.
WITH pf AS (
SELECT id,
  CASE WHEN regexp_matches(coalesce(homepage, ''), '[^\s]') THEN 1 ELSE 0 END AS homepage,
  CASE WHEN regexp_matches(coalesce(has_readme, ''), '[^\s]') THEN 1 ELSE 0 END AS has_readme,
  CASE WHEN regexp_matches(coalesce(has_contributing, ''), '[^\s]') THEN 1 ELSE 0 END AS has_contributing
FROM repositories
),
gf AS (
WITH rd AS (
  SELECT full_name, arg_max_null(content, (fetched_at, length(content), content)) AS readme
  FROM repo_files WHERE path = 'README.md' GROUP BY full_name),
rr AS (SELECT r.id, r.full_name, coalesce(rd.readme, '') AS readme FROM repositories r LEFT JOIN rd USING (full_name))
SELECT id, CASE WHEN len(list_intersect(regexp_split_to_array(lower(readme), '\s+'),
       ['charter', 'committee', 'council', 'governance', 'maintainers', 'steering', 'vote'])) > 0 THEN 1 ELSE 0 END
       AS governance
FROM rr
)
SELECT pf.id, (round_even(100.0 * (20 * (0.4 * pf.homepage + 0.3 * pf.has_contributing + 0.2 * pf.has_readme + 0.1 * gf.governance)), 0) / 100.0) AS fundamental_score FROM pf JOIN gf USING (id)
