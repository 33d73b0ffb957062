-- The queued requests that are neither stubbed nor cached, with the first such one of their key.
SELECT request.*, verdict,
    first_value(rid) OVER (PARTITION BY request.instance, request.gid ORDER BY ts, rid)
        AS first_rid,
    rid = first_rid OR verdict = 'forced' AS planned
FROM (SELECT DISTINCT * FROM queued_requests) AS request
JOIN ${cache_lookup} USING (rid)
ANTI JOIN ${intercept_requests} USING (rid)
WHERE verdict <> 'hit'
