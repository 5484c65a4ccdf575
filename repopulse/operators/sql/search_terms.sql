-- Social and Q&A search terms of every repository.
WITH terms AS (
  SELECT id, full_name,
    CASE WHEN regexp_replace(regexp_replace(substr(full_name, instr(full_name, '/') + 1), '^[.\-+*$:;!?,]', ''),
                             '[.\-+*$:;!?,]$', '') = 'http' THEN full_name
         ELSE regexp_replace(regexp_replace(substr(full_name, instr(full_name, '/') + 1), '^[.\-+*$:;!?,]', ''),
                             '[.\-+*$:;!?,]$', '') END AS social_term,
    substr(full_name, instr(full_name, '/') + 1) AS qa_term
  FROM repositories)
SELECT id, full_name, social_term, qa_term FROM terms
