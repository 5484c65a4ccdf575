-- Rounded population z-scores of repository counts.
SELECT id, CASE WHEN stddev_pop(stargazers_count) OVER () <> 0 THEN round_even(100.0 * (stargazers_count - avg(stargazers_count) OVER ()) / stddev_pop(stargazers_count) OVER (), 0) / 100.0 END AS stargazers_zscore, CASE WHEN stddev_pop(forks_count) OVER () <> 0 THEN round_even(100.0 * (forks_count - avg(forks_count) OVER ()) / stddev_pop(forks_count) OVER (), 0) / 100.0 END AS forks_zscore,
  CASE WHEN stddev_pop(subscribers_count) OVER () <> 0 THEN round_even(100.0 * (subscribers_count - avg(subscribers_count) OVER ()) / stddev_pop(subscribers_count) OVER (), 0) / 100.0 END AS subscribers_zscore, CASE WHEN stddev_pop(contributions_count) OVER () <> 0 THEN round_even(100.0 * (contributions_count - avg(contributions_count) OVER ()) / stddev_pop(contributions_count) OVER (), 0) / 100.0 END AS contributions_zscore
FROM repositories
