-- Latest content of every documentation file with '.md' in its path.
SELECT full_name, path, content FROM repo_files WHERE contains(path, '.md')
QUALIFY row_number() OVER (PARTITION BY full_name, path
                           ORDER BY fetched_at DESC NULLS LAST, length(content) DESC NULLS LAST, content DESC NULLS LAST) = 1
