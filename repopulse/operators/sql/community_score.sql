-- The community component and its four parts.
WITH pf AS (
SELECT id,
  CASE WHEN regexp_matches(coalesce(homepage, ''), '[^\s]') THEN 1 ELSE 0 END AS homepage,
  CASE WHEN regexp_matches(coalesce(has_readme, ''), '[^\s]') THEN 1 ELSE 0 END AS has_readme,
  CASE WHEN regexp_matches(coalesce(has_contributing, ''), '[^\s]') THEN 1 ELSE 0 END AS has_contributing
FROM repositories
),
gf AS (
WITH rd AS (
  SELECT full_name, arg_max_null(content, (fetched_at, length(content), content)) AS readme
  FROM repo_files WHERE path = 'README.md' GROUP BY full_name),
rr AS (SELECT r.id, r.full_name, coalesce(rd.readme, '') AS readme FROM repositories r LEFT JOIN rd USING (full_name))
SELECT id, CASE WHEN len(list_intersect(regexp_split_to_array(lower(readme), '\s+'),
       ['charter', 'committee', 'council', 'governance', 'maintainers', 'steering', 'vote'])) > 0 THEN 1 ELSE 0 END
       AS governance
FROM rr
),
ts AS (
WITH terms AS (
  SELECT id, full_name,
    CASE WHEN regexp_replace(regexp_replace(substr(full_name, instr(full_name, '/') + 1), '^[.\-+*$:;!?,]', ''),
                             '[.\-+*$:;!?,]$', '') = 'http' THEN full_name
         ELSE regexp_replace(regexp_replace(substr(full_name, instr(full_name, '/') + 1), '^[.\-+*$:;!?,]', ''),
                             '[.\-+*$:;!?,]$', '') END AS social_term,
    substr(full_name, instr(full_name, '/') + 1) AS qa_term
  FROM repositories),
posts AS (
  SELECT lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS k, tweet_id,
         max(created_at) AS created_at, max(retweet_count) AS retweet_count, max(reply_count) AS reply_count,
         max(like_count) AS like_count, max(quote_count) AS quote_count
  FROM tweets GROUP BY 1, 2),
top AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY k ORDER BY created_at DESC, tweet_id DESC) <= 100),
st AS (SELECT k, count(*) AS n, sum(retweet_count) AS rt, sum(reply_count) AS rp, sum(like_count) AS lk,
              sum(quote_count) AS qt FROM top GROUP BY k)
SELECT t.id, coalesce(n, 0) AS tweet_count, coalesce(rt, 0) AS retweet_count, coalesce(rp, 0) AS reply_count,
       coalesce(lk, 0) AS like_count, coalesce(qt, 0) AS quote_count
FROM terms t LEFT JOIN st ON st.k = lower(regexp_replace(t.social_term, '^\s+|\s+$', '', 'g'))
),
qs AS (
WITH terms AS (
  SELECT id, full_name,
    CASE WHEN regexp_replace(regexp_replace(substr(full_name, instr(full_name, '/') + 1), '^[.\-+*$:;!?,]', ''),
                             '[.\-+*$:;!?,]$', '') = 'http' THEN full_name
         ELSE regexp_replace(regexp_replace(substr(full_name, instr(full_name, '/') + 1), '^[.\-+*$:;!?,]', ''),
                             '[.\-+*$:;!?,]$', '') END AS social_term,
    substr(full_name, instr(full_name, '/') + 1) AS qa_term
  FROM repositories),
q AS (
  SELECT *, lower(regexp_replace(term, '^\s+|\s+$', '', 'g')) AS k FROM questions
  WHERE created_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-06-30 00:00:00+00'),
top AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY k ORDER BY last_activity_at DESC NULLS LAST,
        question_id DESC) <= 100),
st AS (SELECT k, count(*) AS n, sum(view_count) AS v, sum(answer_count) AS a, sum(score) AS s,
              count(*) FILTER (WHERE is_answered) AS ans FROM top GROUP BY k)
SELECT t.id, coalesce(n, 0) AS question_count, coalesce(v, 0) AS view_count, coalesce(a, 0) AS answer_count,
       coalesce(s, 0) AS score, coalesce(ans, 0) AS is_answered
FROM terms t LEFT JOIN st ON st.k = lower(regexp_replace(t.qa_term, '^\s+|\s+$', '', 'g'))
),
ip AS (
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
, parts AS (SELECT r.id, (round_even(100.0 * (20 * (0.4 * pf.homepage + 0.3 * pf.has_contributing + 0.2 * pf.has_readme + 0.1 * gf.governance)), 0) / 100.0) AS fundamental_score, (round_even(100.0 * (5 * (((coalesce(CAST(ip.open_issues_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.open_issues_count AS DOUBLE), 0.0)))) + ((coalesce(CAST(ip.open_pr_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.open_pr_count AS DOUBLE), 0.0)))) + ((coalesce(CAST(ip.closed_issues_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.closed_issues_count AS DOUBLE), 0.0)))) + ((coalesce(CAST(ip.closed_pr_count AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(ip.closed_pr_count AS DOUBLE), 0.0))))) + 10 * (((coalesce(CAST(wc.weekly_commits AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(wc.weekly_commits AS DOUBLE), 0.0)))) + ((coalesce(CAST(cc.contrib_stats AS DOUBLE), 0.0)) / (1.0 + (coalesce(CAST(cc.contrib_stats AS DOUBLE), 0.0)))))), 0) / 100.0) AS github_activity, (round_even(100.0 * (5 * ((CASE WHEN (ts.tweet_count) = 0 THEN 0.0 ELSE (((ts.like_count) / CAST(ts.tweet_count AS DOUBLE)) / (1.0 + ((ts.like_count) / CAST(ts.tweet_count AS DOUBLE)))) END) + (CASE WHEN (ts.tweet_count) = 0 THEN 0.0 ELSE (((ts.retweet_count) / CAST(ts.tweet_count AS DOUBLE)) / (1.0 + ((ts.retweet_count) / CAST(ts.tweet_count AS DOUBLE)))) END) + ((ts.reply_count + ts.quote_count) / (1.0 + (ts.reply_count + ts.quote_count))) + ((ts.tweet_count) / (1.0 + (ts.tweet_count))))), 0) / 100.0) AS twitter_activity, (round_even(100.0 * (5 * (((qs.question_count) / (1.0 + (qs.question_count))) + (CASE WHEN (qs.question_count) = 0 THEN 0.0 ELSE (((qs.is_answered) / CAST(qs.question_count AS DOUBLE)) / (1.0 + ((qs.is_answered) / CAST(qs.question_count AS DOUBLE)))) END) + (CASE WHEN (qs.question_count) = 0 THEN 0.0 ELSE (((qs.view_count) / CAST(qs.question_count AS DOUBLE)) / (1.0 + ((qs.view_count) / CAST(qs.question_count AS DOUBLE)))) END) + (CASE WHEN (qs.question_count) = 0 THEN 0.0 ELSE (((qs.answer_count) / CAST(qs.question_count AS DOUBLE)) / (1.0 + ((qs.answer_count) / CAST(qs.question_count AS DOUBLE)))) END))), 0) / 100.0) AS stackoverflow_activity FROM repositories r JOIN pf ON pf.id = r.id JOIN gf ON gf.id = r.id JOIN ts ON ts.id = r.id JOIN qs ON qs.id = r.id LEFT JOIN ip ON ip.full_name = r.full_name LEFT JOIN wc ON wc.id = r.id LEFT JOIN cc ON cc.full_name = r.full_name)
SELECT *, (round_even(100.0 * (fundamental_score + github_activity + twitter_activity + stackoverflow_activity), 0) / 100.0) AS community FROM parts
