-- Display names and their sorted positions.
WITH s AS (
  SELECT id, full_name,
    upper(substr(split_part(full_name, '/', -1), 1, 1)) || lower(substr(split_part(full_name, '/', -1), 2)) AS short_name
  FROM repositories)
SELECT id, full_name, short_name, CAST(row_number() OVER (ORDER BY short_name COLLATE C, id) AS INTEGER) AS position
FROM s
