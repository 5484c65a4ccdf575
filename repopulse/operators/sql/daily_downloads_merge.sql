-- Latest fetch of each (platform, package, day), the greatest count breaking ties.
SELECT platform, package, day, arg_max_null(downloads, (fetched_at, downloads)) AS downloads, max(fetched_at) AS fetched_at
FROM daily_downloads GROUP BY platform, package, day
