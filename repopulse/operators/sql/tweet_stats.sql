-- Newest distinct matching posts per repository (at most 100) and sums of their counts.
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
