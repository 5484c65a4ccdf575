-- Release numbers split into major, minor and patch strings.
SELECT version_id,
       string_split(number, '.')[1] AS major,
       CASE WHEN len(string_split(number, '.')) >= 2 THEN string_split(number, '.')[2] ELSE '0' END AS minor,
       CASE WHEN len(string_split(number, '.')) >= 3 THEN array_to_string(string_split(number, '.')[3:], '.')
            ELSE '0' END AS patch
FROM releases
