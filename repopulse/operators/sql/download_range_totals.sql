-- Recent and (Cran) all-time downloads from the latest fetch of each day.
WITH d AS (
  SELECT platform, package, day, arg_max_null(downloads, (fetched_at, downloads)) AS downloads
  FROM daily_downloads WHERE platform IN ('NPM', 'Cran') GROUP BY platform, package, day)
SELECT platform, package,
  coalesce(sum(downloads) FILTER (WHERE day > DATE '2024-04-01' AND day <= DATE '2024-06-30'), 0) AS recent_downloads,
  CASE WHEN platform = 'Cran' THEN coalesce(sum(downloads) FILTER (WHERE day <= DATE '2024-06-30'), 0) END
    AS total_downloads
FROM d GROUP BY platform, package
