-- Scanner reports of catalog repositories.
SELECT r.id AS repository_id, r.full_name, s.date, s.repo.commit AS commit, s.score
FROM scorecards s JOIN repositories r ON s.repo.name = 'github.com/' || r.full_name
