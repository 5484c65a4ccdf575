-- Distinct download events per Pypi package dated in the 91 days ending at as_of.
WITH ev AS (
  SELECT package, count(DISTINCT event_id) AS n FROM download_events
  WHERE CAST(timezone('UTC', downloaded_at) AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
  GROUP BY package)
SELECT p.id AS project_id, p.name AS package, coalesce(ev.n, 0) AS recent_downloads
FROM packages p LEFT JOIN ev ON ev.package = p.name WHERE p.platform = 'Pypi'
