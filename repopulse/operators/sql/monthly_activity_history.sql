-- Releases, downloads, posts and questions of every repository by UTC month.
WITH part AS (SELECT DISTINCT id, full_name, substr(full_name, instr(full_name, '/') + 1) AS qa FROM repositories),
terms AS (SELECT *, regexp_replace(regexp_replace(qa, '^[.\-+*$:;!?,]', ''), '[.\-+*$:;!?,]$', '') AS social FROM part),
record AS (
  SELECT 'r' AS kind, p.repository_id AS id, published_at AS seen_at, version_id AS record
  FROM releases r JOIN packages p ON p.id = r.project_id
  UNION ALL
  SELECT 'd', p.repository_id, downloaded_at, event_id FROM download_events e JOIN packages p ON p.name = e.package AND p.platform = 'Pypi'
  UNION ALL
  SELECT 'p', t.id, created_at, tweet_id FROM tweets w JOIN terms t
    ON lower(regexp_replace(w.term, '^\s+|\s+$', '', 'g'))
     = lower(regexp_replace(CASE WHEN social = 'http' THEN full_name ELSE social END, '^\s+|\s+$', '', 'g'))
  UNION ALL
  SELECT 'q', t.id, created_at, question_id FROM questions q JOIN terms t
    ON lower(regexp_replace(q.term, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(qa, '^\s+|\s+$', '', 'g')))
SELECT id, CAST(date_trunc('month', seen_at) AS DATE) AS month,
       count(DISTINCT record) FILTER (kind = 'r') AS releases, count(DISTINCT record) FILTER (kind = 'd') AS downloads,
       count(DISTINCT record) FILTER (kind = 'p') AS posts, count(DISTINCT record) FILTER (kind = 'q') AS questions
FROM record WHERE seen_at IS NOT NULL AND id IN (SELECT id FROM repositories) GROUP BY 1, 2
