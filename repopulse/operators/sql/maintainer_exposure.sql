-- People with at least 55% of a repository's commits, and what depends on the packages of those repositories.
WITH entries AS (SELECT DISTINCT * FROM contributor_commits),
total AS (SELECT full_name, sum(commits) AS t FROM entries GROUP BY 1),
person AS (SELECT full_name, contributor_id, sum(commits) AS c FROM entries WHERE contributor_id IS NOT NULL GROUP BY 1, 2),
held AS (
  SELECT contributor_id, id FROM person JOIN total USING (full_name) JOIN repositories USING (full_name)
  WHERE t > 0 AND 100 * c >= 55 * t),
deps AS (
  SELECT h.contributor_id, sum(dependents_count) AS d, sum(dependent_repos_count) AS r
  FROM (SELECT DISTINCT * FROM held) h JOIN packages p ON p.repository_id = h.id GROUP BY 1)
SELECT contributor_id, count(*) AS sole_repositories, coalesce(any_value(d), 0) AS dependents,
       coalesce(any_value(r), 0) AS dependent_repos
FROM held LEFT JOIN deps USING (contributor_id) GROUP BY 1
