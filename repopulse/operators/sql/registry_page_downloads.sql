-- Total downloads from the latest NuGet, Haxelib, Hackage and Sublime pages.
WITH lp AS (
  SELECT source, key, m.s AS status, m.b AS body FROM (
    SELECT source, key, max({'f': fetched_at, 's': status, 'b': body}) AS m FROM payloads
    WHERE source IN ('nuget', 'haxelib', 'hackage', 'sublime') GROUP BY source, key)),
ok AS (
  SELECT *, status = 200 AND body IS NOT NULL AND length(body) > 0 AS good,
         coalesce(regexp_matches(rtrim(body, ' '||chr(9)||chr(10)||chr(13)), '</' || regexp_extract(body, '^\s*<([A-Za-z][A-Za-z0-9]*)', 1) || '>$')
                  AND regexp_extract(body, '^\s*<([A-Za-z][A-Za-z0-9]*)', 1) <> '', false) AS html_ok
  FROM lp),
x AS (
  SELECT source, key, good AND html_ok AS g, body,
    regexp_extract_all(body, '(?s)<td\b[^>]*>(.*?)</td>', 1) AS cells,
    regexp_extract(body, '<span\b[^>]*class\s*=\s*"([^"]*\s)?download-info-content(\s[^"]*)?"[^>]*>([^<]*)</span>', 3) AS nt,
    regexp_matches(body, '<span\b[^>]*class\s*=\s*"([^"]*\s)?download-info-content(\s[^"]*)?"[^>]*>([^<]*)</span>') AS nf
  FROM ok),
y AS (
  SELECT *, replace(trim(nt), ',', '') AS t,
    list_filter(cells, lambda c: regexp_matches(c, '^[0-9]+$')) AS dc,
    list_filter(cells, lambda c: contains(c, ' total')) AS tc,
    replace(regexp_extract(regexp_extract(body, '<span\b[^>]*class\s*=\s*"installs"[^>]*>', 0), '\stitle\s*=\s*"([^"]*)"', 1), ',', '') AS title
  FROM x)
SELECT source, key, CASE WHEN NOT g THEN NULL
  WHEN source = 'nuget' THEN CASE WHEN nf AND regexp_matches(t, '^([0-9]+(\.[0-9]+)?)\s*([KMB]?)$') THEN
      CAST(floor(CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DECIMAL(30, 6)) *
        CASE regexp_extract(t, '([KMB]?)$', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END) AS BIGINT) END
  WHEN source = 'haxelib' THEN CASE WHEN len(dc) > 0 THEN list_sum(list_transform(dc, lambda c: CAST(c AS BIGINT))) END
  WHEN source = 'hackage' THEN TRY_CAST(nullif(regexp_extract(tc[len(tc)], '([0-9]+) total', 1), '') AS BIGINT)
  WHEN source = 'sublime' THEN CASE WHEN regexp_matches(title, '^[0-9]+$') THEN CAST(title AS BIGINT) END END AS total_downloads
FROM y
