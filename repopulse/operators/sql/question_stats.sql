-- Most recently active matching questions of the 90 days before as_of (at most 100) and their sums.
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
