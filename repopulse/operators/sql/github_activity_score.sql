-- 0-30 points from issue and pull request counts, weekly commits and contributor spread.
WITH ip AS (
WITH lp AS (
  SELECT source, key, m.s AS status, m.b AS body FROM (
    SELECT source, key, max({'f': fetched_at, 's': status, 'b': body}) AS m FROM payloads
    WHERE source IN ('issues_page', 'pulls_page') GROUP BY source, key)),
ok AS (
  SELECT *, status = 200 AND body IS NOT NULL AND length(body) > 0 AS good,
         coalesce(regexp_matches(rtrim(body, ' '||chr(9)||chr(10)||chr(13)), '</' || regexp_extract(body, '^\s*<([A-Za-z][A-Za-z0-9]*)', 1) || '>$')
                  AND regexp_extract(body, '^\s*<([A-Za-z][A-Za-z0-9]*)', 1) <> '', false) AS html_ok
  FROM lp),
a AS (
  SELECT source, key, good AND html_ok AS g,
         list_transform(regexp_extract_all(body, '(?s)<a\b[^>]*>(.*?)</a>', 1), lambda x: regexp_replace(x, '<[^>]*>', '', 'g')) AS texts
  FROM ok),
n AS (
  SELECT source, key,
    CASE WHEN g THEN TRY_CAST(nullif(replace(regexp_extract(list_filter(texts, lambda x: contains(x, 'Open'))[1], '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT) END AS o,
    CASE WHEN g THEN TRY_CAST(nullif(replace(regexp_extract(list_filter(texts, lambda x: contains(x, 'Closed'))[1], '([0-9][0-9,]*)', 1), ',', ''), '') AS BIGINT) END AS c
  FROM a)
SELECT key AS full_name,
  max(o) FILTER (WHERE source = 'issues_page') AS open_issues_count, max(c) FILTER (WHERE source = 'issues_page') AS closed_issues_count,
  max(o) FILTER (WHERE source = 'pulls_page') AS open_pr_count, max(c) FILTER (WHERE source = 'pulls_page') AS closed_pr_count
FROM n GROUP BY key
),
wc AS (
SELECT id, CASE WHEN len(commit_weeks) > 0 THEN
  round_even(100.0 * list_sum(list_transform(commit_weeks, lambda x: coalesce(x, 0))) / len(commit_weeks), 0) / 100.0
  END AS weekly_commits
FROM repositories
),
cc AS (
WITH e AS (SELECT DISTINCT full_name, contributor_id, login, commits, fetched_at FROM contributor_commits),
c AS (SELECT full_name, commits,
        sum(commits) OVER (PARTITION BY full_name ORDER BY commits DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(commits) OVER (PARTITION BY full_name) AS total,
        count(*) OVER (PARTITION BY full_name) AS n
      FROM e)
SELECT full_name, max(n) AS contributors, max(total) AS total_commits,
       CAST(count(*) FILTER (WHERE 100 * cum < 55 * total) AS INTEGER) AS contrib_stats
FROM c GROUP BY full_name
)
SELECT r.id, (round_even(100.0 * (5 * (((coalesce(CAST(ip.open_issues_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.open_issues_count AS DOUBLE), 0.0)))) + ((coalesce(CAST(ip.open_pr_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.open_pr_count AS DOUBLE), 0.0)))) + ((coalesce(CAST(ip.closed_issues_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.closed_issues_count AS DOUBLE), 0.0)))) + ((coalesce(CAST(ip.closed_pr_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.closed_pr_count AS DOUBLE), 0.0))))) + 10 * (((coalesce(CAST(wc.weekly_commits AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(wc.weekly_commits AS DOUBLE), 0.0)))) + ((coalesce(CAST(cc.contrib_stats AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(cc.contrib_stats AS DOUBLE), 0.0)))))), 0) / 100.0) AS github_activity FROM repositories r LEFT JOIN ip ON ip.full_name = r.full_name LEFT JOIN wc ON wc.id = r.id LEFT JOIN cc ON cc.full_name = r.full_name
