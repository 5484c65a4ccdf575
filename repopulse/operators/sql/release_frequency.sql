-- Yearly-normalised release frequencies over each repository's release age.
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
c AS (SELECT repository_id,
        count(*) FILTER (WHERE release_type = 'MAJOR') AS major_count,
        count(*) FILTER (WHERE release_type = 'MINOR') AS minor_count,
        count(*) FILTER (WHERE release_type = 'PATCH') AS patch_count,
        min(published_at) AS first_at
      FROM cl GROUP BY repository_id),
s AS (SELECT repository_id, max(updated_at) AS updated_at FROM packages
      WHERE repository_id IS NOT NULL AND id IN (SELECT project_id FROM releases) GROUP BY repository_id),
a AS (SELECT c.*, (epoch_us(s.updated_at) - epoch_us(c.first_at)) / 86400000000.0 AS age_days
      FROM c LEFT JOIN s USING (repository_id)),
fq AS (SELECT repository_id, age_days,
        CASE WHEN age_days <> 0 THEN (round_even(100.0 * (major_count / (age_days / (365.0 / 1))), 0) / 100.0) END AS major_freq,
        CASE WHEN age_days <> 0 THEN (round_even(100.0 * (minor_count / (age_days / (365.0 / 3))), 0) / 100.0) END AS minor_freq,
        CASE WHEN age_days <> 0 THEN (round_even(100.0 * (patch_count / (age_days / (365.0 / 18))), 0) / 100.0) END AS patch_freq
      FROM a)
SELECT *, CASE WHEN age_days <> 0 THEN (round_even(100.0 * ((ln(1 + (minor_freq + patch_freq)) / (1 + ln(1 + (minor_freq + patch_freq))))), 0) / 100.0) END AS weighted_freq FROM fq
