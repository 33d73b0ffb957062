-- Each key's requests, one step at a time, against the last kept response.
WITH RECURSIVE requests AS MATERIALIZED ${queued_exchanges}, walk AS (
    SELECT instance, gid, step, rid, NULL::VARCHAR AS served_by_rid,
        if(good IS NULL, NULL, {rid: rid, ts: ts, good: good}) AS entry
    FROM requests
    WHERE step = 1
    UNION ALL
    SELECT instance, gid, step, rid, if(hit, entry.rid, NULL),
        if(hit OR good IS NULL, entry, {rid: rid, ts: ts, good: good})
    FROM (
        SELECT request.*, entry, entry IS NOT NULL AND (entry.good OR serve_failures) AND (
            max_age_s IS NULL
            OR max_age_s <> 0 AND epoch_us(ts) - epoch_us(entry.ts) <= max_age_s::HUGEINT * 1000000
        ) AS hit
        FROM walk JOIN requests AS request
            ON request.instance = walk.instance AND request.gid = walk.gid
            AND request.step = walk.step + 1
    )
)
SELECT rid, instance, gid, served_by_rid IS NULL AS kept, served_by_rid FROM walk
