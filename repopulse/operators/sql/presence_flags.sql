-- Homepage, README and contributing-guide presence flags.
SELECT id,
  CASE WHEN regexp_matches(coalesce(homepage, ''), '[^\s]') THEN 1 ELSE 0 END AS homepage,
  CASE WHEN regexp_matches(coalesce(has_readme, ''), '[^\s]') THEN 1 ELSE 0 END AS has_readme,
  CASE WHEN regexp_matches(coalesce(has_contributing, ''), '[^\s]') THEN 1 ELSE 0 END AS has_contributing
FROM repositories
