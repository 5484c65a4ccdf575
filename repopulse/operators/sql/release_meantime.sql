-- Mean days between releases per type (major tracks and in-track events for parallel
-- repositories) and the weighted mean-time score.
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
cg AS (
  SELECT *, epoch_us(effective_at) - epoch_us(lag(effective_at) OVER w) AS gap
  FROM cl WINDOW w AS (PARTITION BY repository_id ORDER BY published_at ASC NULLS LAST, version_id)),
par AS (SELECT repository_id FROM cl GROUP BY repository_id HAVING count(*) FILTER (WHERE prev_ma > ma) >= 3),
tr AS (SELECT repository_id, ma, arg_min(effective_at, (published_at IS NULL, published_at, version_id)) AS st
       FROM cl WHERE repository_id IN (SELECT repository_id FROM par) GROUP BY repository_id, ma),
mg AS (SELECT repository_id, 'MAJOR' AS kind, epoch_us(st) - epoch_us(lag(st) OVER (PARTITION BY repository_id ORDER BY ma)) AS gap,
              row_number() OVER (PARTITION BY repository_id ORDER BY ma) AS rn FROM tr),
t AS (
  SELECT *, first_value(mi) OVER tw AS fmi, first_value(pa) OVER tw AS fpa, first_value(effective_at) OVER tw AS st,
         row_number() OVER tw AS trn
  FROM cl WHERE repository_id IN (SELECT repository_id FROM par)
  WINDOW tw AS (PARTITION BY repository_id, ma ORDER BY published_at ASC NULLS LAST, version_id)),
ev AS (
  SELECT * FROM (SELECT *, CASE WHEN trn > 1 AND mi > fmi THEN 'MINOR' WHEN trn > 1 AND pa > fpa THEN 'PATCH' END AS et FROM t)
  WHERE et IS NOT NULL),
eg AS (
  SELECT repository_id, ma, version_id, et, effective_at, st,
    lag(version_id) OVER (PARTITION BY repository_id, ma, et ORDER BY published_at ASC NULLS LAST, version_id) AS pm_id,
    lag(effective_at) OVER (PARTITION BY repository_id, ma, et ORDER BY published_at ASC NULLS LAST, version_id) AS pm_at,
    lag(version_id) OVER (PARTITION BY repository_id, ma ORDER BY published_at ASC NULLS LAST, version_id) AS pe_id,
    lag(effective_at) OVER (PARTITION BY repository_id, ma ORDER BY published_at ASC NULLS LAST, version_id) AS pe_at
  FROM ev),
tg AS (
  SELECT repository_id, ma, version_id, et AS kind,
    epoch_us(effective_at) - epoch_us(CASE WHEN et = 'MINOR' THEN (CASE WHEN pm_id IS NULL THEN st ELSE pm_at END)
                                           ELSE (CASE WHEN pe_id IS NULL THEN st ELSE pe_at END) END) AS gap
  FROM eg),
gaps AS (
  SELECT repository_id, release_type AS kind, gap FROM cg
  WHERE release_type IN ('MAJOR', 'MINOR', 'PATCH') AND repository_id NOT IN (SELECT repository_id FROM par)
  UNION ALL SELECT repository_id, kind, gap FROM mg WHERE rn > 1
  UNION ALL SELECT repository_id, kind, gap FROM tg),
gz AS (SELECT repository_id, kind, CASE WHEN gap <> 0 THEN gap END AS gap FROM gaps),
mm AS (SELECT repository_id,
         round_even(100.0 * (sum(gap) FILTER (WHERE kind = 'MAJOR') / 86400000000.0 / count(gap) FILTER (WHERE kind = 'MAJOR')), 0) / 100.0 AS ma_m,
         round_even(100.0 * (sum(gap) FILTER (WHERE kind = 'MINOR') / 86400000000.0 / count(gap) FILTER (WHERE kind = 'MINOR')), 0) / 100.0 AS mi_m,
         round_even(100.0 * (sum(gap) FILTER (WHERE kind = 'PATCH') / 86400000000.0 / count(gap) FILTER (WHERE kind = 'PATCH')), 0) / 100.0 AS pa_m
       FROM gz GROUP BY repository_id),
n AS (SELECT repository_id, count(*) AS kept FROM cl GROUP BY repository_id),
w AS (SELECT n.repository_id, n.kept, mm.ma_m, mm.mi_m, mm.pa_m,
        coalesce(CASE WHEN mm.ma_m <> 0 THEN 6.0 / mm.ma_m END, 0.0) + coalesce(CASE WHEN mm.mi_m <> 0 THEN 4.0 / mm.mi_m END, 0.0)
          + coalesce(CASE WHEN mm.pa_m <> 0 THEN 2.0 / mm.pa_m END, 0.0) AS tsum
      FROM n LEFT JOIN mm USING (repository_id)),
mt AS (SELECT repository_id,
         CASE WHEN kept < 2 THEN 0.0 ELSE ma_m END AS major_meantime,
         CASE WHEN kept < 2 THEN 0.0 ELSE mi_m END AS minor_meantime,
         CASE WHEN kept < 2 THEN 0.0 ELSE pa_m END AS patch_meantime,
         CASE WHEN kept < 2 THEN 0.0 WHEN 1 + tsum > 0 THEN round_even(100.0 * (ln(1 + tsum) / (1 + ln(1 + tsum))), 0) / 100.0 END AS weighted_meantime
       FROM w)
SELECT * FROM mt
