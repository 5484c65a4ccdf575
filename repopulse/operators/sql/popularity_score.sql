-- Popularity score per repository with recent Pypi downloads as the download figure.
WITH ev AS (
  SELECT package, count(DISTINCT event_id) AS n FROM download_events
  WHERE CAST(timezone('UTC', downloaded_at) AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
  GROUP BY package),
pk AS (
  SELECT p.repository_id, sum(p.dependent_repos_count) AS dependent_repos_count, sum(p.dependents_count) AS dependents_count,
         sum(CASE WHEN p.platform = 'Pypi' THEN coalesce(ev.n, 0) END) AS recent_downloads
  FROM packages p LEFT JOIN ev ON ev.package = p.name AND p.platform = 'Pypi'
  WHERE p.repository_id IS NOT NULL GROUP BY p.repository_id),
j AS (SELECT pk.*, r.contributions_count AS c, r.subscribers_count AS s, r.stargazers_count AS st, r.forks_count AS f
      FROM pk JOIN repositories r ON r.id = pk.repository_id),
sc AS (SELECT repository_id, dependent_repos_count, dependents_count, recent_downloads,
  round_even(100.0 * (CASE WHEN recent_downloads IS NOT NULL THEN
      15 * ln(1 + c) / (1 + ln(1 + c)) + 5 * ln(1 + s) / (1 + ln(1 + s))
      + 40 * ln(1 + dependent_repos_count) / (1 + ln(1 + dependent_repos_count)) + 10 * ln(1 + st) / (1 + ln(1 + st))
      + 15 * ln(1 + dependents_count) / (1 + ln(1 + dependents_count)) + 5 * ln(1 + f) / (1 + ln(1 + f))
      + 10 * ln(1 + recent_downloads) / (1 + ln(1 + recent_downloads))
    ELSE 15 * ln(1 + c) / (1 + ln(1 + c)) + 5 * ln(1 + s) / (1 + ln(1 + s))
      + 40 * ln(1 + dependent_repos_count) / (1 + ln(1 + dependent_repos_count)) + 15 * ln(1 + st) / (1 + ln(1 + st))
      + 20 * ln(1 + dependents_count) / (1 + ln(1 + dependents_count)) + 5 * ln(1 + f) / (1 + ln(1 + f)) END), 0)
    / 100.0 AS popularity_score
  FROM j)
SELECT * FROM sc
