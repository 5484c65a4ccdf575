-- Mean commits per week over the last year, rounded half to even on two places.
SELECT id, CASE WHEN len(commit_weeks) > 0 THEN
  round_even(100.0 * list_sum(list_transform(commit_weeks, lambda x: coalesce(x, 0))) / len(commit_weeks), 0) / 100.0
  END AS weekly_commits
FROM repositories
