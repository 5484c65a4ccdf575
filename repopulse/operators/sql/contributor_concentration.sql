-- Leading contributors whose cumulative commits stay under 55% of the total, by brute force.
WITH e AS (SELECT DISTINCT full_name, contributor_id, login, commits, fetched_at FROM contributor_commits),
c AS (SELECT full_name, commits,
        sum(commits) OVER (PARTITION BY full_name ORDER BY commits DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(commits) OVER (PARTITION BY full_name) AS total,
        count(*) OVER (PARTITION BY full_name) AS n
      FROM e)
SELECT full_name, max(n) AS contributors, max(total) AS total_commits,
       CAST(count(*) FILTER (WHERE 100 * cum < 55 * total) AS INTEGER) AS contrib_stats
FROM c GROUP BY full_name
