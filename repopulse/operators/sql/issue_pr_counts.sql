-- Open and closed issue and pull request counts from the latest list pages.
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
