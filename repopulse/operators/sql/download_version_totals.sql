-- All-time Clojars downloads: the sum of the latest version-to-count object.
WITH lp AS (
  SELECT key, m.s AS status, m.b AS body FROM (
    SELECT key, max({'f': fetched_at, 's': status, 'b': body}) AS m FROM payloads WHERE source = 'clojars' GROUP BY key)),
vb AS (SELECT key, CASE WHEN status = 200 AND length(body) > 0 AND coalesce(json_valid(body), false) THEN body END AS jb
       FROM lp),
ob AS (SELECT key, CASE WHEN json_type(jb) = 'OBJECT' THEN jb END AS body FROM vb)
SELECT key, CASE WHEN body IS NOT NULL THEN
  coalesce(list_sum(list_transform(json_keys(body), lambda k: CAST(json_extract(body, '$."' || k || '"') AS BIGINT))), 0) END
  AS total_downloads
FROM ob
