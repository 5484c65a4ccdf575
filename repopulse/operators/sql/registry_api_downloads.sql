-- Download counts from the latest Rubygems, CocoaPods, Packagist, Emacs and NPM JSON answers.
WITH lp AS (
  SELECT source, key, m.s AS status, m.b AS body FROM (
    SELECT source, key, max({'f': fetched_at, 's': status, 'b': body}) AS m FROM payloads
    WHERE source IN ('rubygems', 'cocoapods', 'packagist', 'emacs', 'npm') GROUP BY source, key)),
vb AS (SELECT source, key, CASE WHEN status = 200 AND length(body) > 0 AND coalesce(json_valid(body), false)
                 THEN body END AS jb FROM lp),
ok AS (SELECT source, key, CASE WHEN json_type(jb) = 'OBJECT' THEN jb END AS body FROM vb),
ok2 AS (SELECT *, body IS NOT NULL AS g FROM ok),
v AS (SELECT source, key, g, CASE source
    WHEN 'rubygems' THEN json_extract_string(body, '$.total_downloads')
    WHEN 'cocoapods' THEN json_extract_string(body, '$.stats.download_total')
    WHEN 'packagist' THEN json_extract_string(body, '$.package.downloads.total')
    WHEN 'emacs' THEN json_extract_string(body, '$."' || key || '"') END AS t,
    CASE WHEN source = 'npm' THEN json_extract_string(body, '$.downloads') END AS r
  FROM ok2)
SELECT source, key, CASE WHEN g AND regexp_matches(t, '^-?[0-9]+$') THEN CAST(t AS BIGINT) END AS total_downloads,
       CASE WHEN g AND regexp_matches(r, '^-?[0-9]+$') THEN CAST(r AS BIGINT) END AS recent_downloads
FROM v
