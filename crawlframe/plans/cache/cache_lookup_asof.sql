-- The version in force at each lookup's time, and when the next one was stored.
SELECT lookup_id, version.rid AS version_rid, stored_at, status_code,
    (SELECT min(later.stored_at) FROM cache_versions AS later
     WHERE later.instance = lookup.instance AND later.gid = lookup.gid AND later.stored_at > as_of)
        AS replaced_at
FROM log_lookups AS lookup
LEFT JOIN cache_versions AS version
    ON version.instance = lookup.instance AND version.gid = lookup.gid
    AND stored_at <= coalesce(as_of, 'infinity')
WHERE lookup.gid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY stored_at DESC, version.rid DESC) = 1
