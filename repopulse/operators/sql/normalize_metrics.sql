-- Log, S-shaped and log-then-S normalisations of stars, and the fork ratio.
SELECT id, ln(1 + stargazers_count) AS log_stars, stargazers_count / (1.0 + stargazers_count) AS s_stars,
  ln(1 + stargazers_count) / (1 + ln(1 + stargazers_count)) AS n_stars,
  CASE WHEN stargazers_count = 0 THEN 0.0
       ELSE (forks_count / stargazers_count::DOUBLE) / (1 + forks_count / stargazers_count::DOUBLE) END AS fork_ratio
FROM repositories
