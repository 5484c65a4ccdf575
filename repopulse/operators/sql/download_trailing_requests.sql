-- Julia downloads in the 90 days before the latest day seen, per package.
WITH d AS (
  SELECT package, day, arg_max_null(downloads, (fetched_at, downloads)) AS downloads
  FROM daily_downloads WHERE platform = 'Julia' GROUP BY package, day),
last AS (SELECT max(day) AS ld FROM d),
u AS (SELECT package, coalesce(sum(downloads) FILTER (WHERE day >= (SELECT ld FROM last) - 90), 0) AS r
      FROM d GROUP BY package)
SELECT p.id AS project_id, p.package_uuid, u.r AS recent_downloads
FROM packages p JOIN u ON u.package = p.package_uuid
