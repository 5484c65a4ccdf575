-- Catalog repositories without any scanner report.
SELECT id, full_name FROM repositories r
WHERE NOT EXISTS (SELECT 1 FROM scorecards s WHERE s.repo.name = 'github.com/' || r.full_name)
