-- Each key's newest cache version.
SELECT *, status_code BETWEEN 200 AND 399 OR status_code = 404 AS good
FROM cache_versions
QUALIFY row_number() OVER (PARTITION BY instance, gid ORDER BY stored_at DESC, rid DESC) = 1
