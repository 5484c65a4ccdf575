-- Days between starts of adjacent major tracks of parallel repositories.
WITH rr AS (
  SELECT r.version_id, p.repository_id, r.project_id, r.number, r.published_at
  FROM releases r JOIN packages p ON p.id = r.project_id
  WHERE p.repository_id IS NOT NULL),
f AS (SELECT *, regexp_matches(number, 'rc|dev|nightly') AS pre FROM rr),
kept AS (SELECT * FROM f QUALIFY NOT pre OR bool_and(pre) OVER (PARTITION BY repository_id)),
pp AS (
  SELECT *, string_split(number, '.') AS p FROM kept),
parts AS (
  SELECT version_id, repository_id, project_id, number, published_at, p[1] AS ma,
         CASE WHEN len(p) >= 2 THEN p[2] ELSE '0' END AS mi,
         CASE WHEN len(p) >= 3 THEN array_to_string(p[3:], '.') ELSE '0' END AS pa
  FROM pp),
cl AS (
  SELECT *,
    CASE WHEN row_number() OVER w = 1 THEN 'FIRST'
         WHEN ma <> lag(ma) OVER w THEN 'MAJOR'
         WHEN mi <> lag(mi) OVER w THEN 'MINOR'
         WHEN pa <> lag(pa) OVER w THEN 'PATCH' ELSE 'FIRST' END AS release_type,
    lag(ma) OVER w AS prev_ma,
    min(published_at) OVER (PARTITION BY repository_id, number) AS effective_at
  FROM parts
  WINDOW w AS (PARTITION BY repository_id ORDER BY published_at ASC NULLS LAST, version_id)),
par AS (SELECT repository_id FROM cl GROUP BY repository_id HAVING count(*) FILTER (WHERE prev_ma > ma) >= 3),
tr AS (SELECT repository_id, ma, arg_min(effective_at, (published_at IS NULL, published_at, version_id)) AS st
       FROM cl WHERE repository_id IN (SELECT repository_id FROM par) GROUP BY repository_id, ma),
g AS (SELECT repository_id, ma, epoch_us(st) - epoch_us(lag(st) OVER (PARTITION BY repository_id ORDER BY ma)) AS gap,
             row_number() OVER (PARTITION BY repository_id ORDER BY ma) AS rn FROM tr)
SELECT repository_id, ma AS major, CASE WHEN gap = 0 THEN NULL ELSE gap / 86400000000.0 END AS gap_days
FROM g WHERE rn > 1
