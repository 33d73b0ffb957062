-- Each key's requests, one step at a time, against an entry that starts as the stored one.
WITH RECURSIVE requests AS MATERIALIZED ${queued_exchanges}, walk AS (
    SELECT instance, gid, 0::BIGINT AS step, '' AS rid, '' AS verdict, '' AS entry_rid,
        {rid: stored.rid, stored: stored_at, good: stored.good} AS entry
    FROM requests LEFT JOIN ${current_entries} AS stored USING (instance, gid)
    WHERE requests.step = 1
    UNION ALL
    SELECT instance, gid, step, rid, verdict, entry.rid,
        if(verdict = 'hit' OR good IS NULL, entry, {rid: rid, stored: ts, good: good})
    FROM (
        SELECT request.*, entry, CASE
            WHEN max_age_s = 0 THEN 'forced'
            WHEN entry.rid IS NULL THEN 'absent'
            WHEN epoch_us(ts) - epoch_us(entry.stored) > max_age_s::HUGEINT * 1000000 THEN 'stale'
            WHEN NOT (entry.good OR serve_failures) THEN 'failure'
            ELSE 'hit'
        END AS verdict
        FROM walk JOIN requests AS request
            ON request.instance = walk.instance AND request.gid = walk.gid
            AND request.step = walk.step + 1
    )
)
SELECT rid, instance, gid, verdict, entry_rid FROM walk WHERE step > 0
