-- What the log and the cache lack of each other, and hits that differ from their entry.
WITH hits AS (
    SELECT hit.rid, hit.instance, hit.gid, CASE
        WHEN entry.rid IS NULL THEN 'hit_without_entry'
        WHEN hit.status_code IS DISTINCT FROM entry.status_code
            OR coalesce(hit.response_body, '') <> coalesce(entry.response_body, '')
            THEN 'hit_differs'
    END AS finding
    FROM request_log AS hit
    LEFT JOIN cache_versions AS entry
        ON entry.instance = hit.instance AND entry.gid = hit.gid AND stored_at <= ts
    WHERE cache_hit
    QUALIFY row_number() OVER (PARTITION BY hit.rid ORDER BY stored_at DESC, entry.rid DESC) = 1
)
SELECT rid, finding, instance, gid FROM hits WHERE finding IS NOT NULL
UNION
SELECT rid, 'not_stored', instance, gid
FROM request_log ANTI JOIN cache_versions USING (rid)
WHERE NOT cache_hit AND status_code IS NOT NULL
UNION
SELECT rid, 'not_logged', instance, gid
FROM cache_versions ANTI JOIN request_log USING (rid)
WHERE stored_at >= (SELECT min(ts) FROM request_log)
