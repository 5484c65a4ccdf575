-- href of the first anchor with class text-bold, role link and target _blank in the latest about page.
WITH lp AS (
  SELECT source, key, m.s AS status, m.b AS body FROM (
    SELECT source, key, max({'f': fetched_at, 's': status, 'b': body}) AS m FROM payloads
    WHERE source IN ('about_page') GROUP BY source, key)),
ok AS (
  SELECT *, status = 200 AND body IS NOT NULL AND length(body) > 0 AS good,
         coalesce(regexp_matches(rtrim(body, ' '||chr(9)||chr(10)||chr(13)), '</' || regexp_extract(body, '^\s*<([A-Za-z][A-Za-z0-9]*)', 1) || '>$')
                  AND regexp_extract(body, '^\s*<([A-Za-z][A-Za-z0-9]*)', 1) <> '', false) AS html_ok
  FROM lp),
a AS (
  SELECT key, good AS g,
    list_filter(regexp_extract_all(body, '<a\b[^>]*>', 0), lambda t: regexp_matches(t, '\sclass\s*=\s*"([^"]*\s)?text-bold(\s[^"]*)?"')
      AND regexp_matches(t, '\srole\s*=\s*"link"') AND regexp_matches(t, '\starget\s*=\s*"_blank"'))[1] AS tag
  FROM ok)
SELECT key, CASE WHEN g AND regexp_matches(tag, '\shref\s*=\s*"') THEN regexp_extract(tag, '\shref\s*=\s*"([^"]*)"', 1) END AS docs_url
FROM a
