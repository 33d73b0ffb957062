-- The verdict of the stored cache on every queued request.
SELECT DISTINCT request.rid, instance, gid, CASE
        WHEN max_age_s = 0 THEN 'forced'
        WHEN entry.rid IS NULL THEN 'absent'
        WHEN epoch_us(ts) - epoch_us(stored_at) > max_age_s::HUGEINT * 1000000 THEN 'stale'
        WHEN NOT (good OR serve_failures) THEN 'failure'
        ELSE 'hit'
    END AS verdict, entry.rid AS entry_rid, status_code
FROM queued_requests AS request
LEFT JOIN ${current_entries} AS entry USING (instance, gid)
