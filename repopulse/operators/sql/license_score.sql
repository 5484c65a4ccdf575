-- Exact lookup of each package's license, the latest revision of the license holding.
WITH l AS (
  SELECT license, arg_max_null(permissiveness_score, revised_at) AS s, arg_max_null(copyleft, revised_at) AS c
  FROM license_scores GROUP BY license)
SELECT p.id AS project_id, p.repository_id, p.licenses AS license, l.s AS license_score, l.c AS copyleft
FROM packages p LEFT JOIN l ON l.license = p.licenses
