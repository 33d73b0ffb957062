-- One outcome for every queued request.
WITH stubs AS ${intercept_requests}, misses AS (
    SELECT miss.rid, instance, gid, planned, response.status_code, response.rid AS source_rid,
        response.rid IS NOT NULL AND (planned OR (good OR serve_failures) AND coalesce(
            epoch_us(ts) - epoch_us(response_ts) <= max_age_s::HUGEINT * 1000000, true
        )) AS answered
    FROM ${restart_misses} AS miss
    LEFT JOIN ${first_responses} AS response ON response.rid = if(planned, miss.rid, first_rid)
)
SELECT rid, instance, stubs.gid, 'intercepted' AS outcome, status_code, NULL AS source_rid
FROM stubs JOIN queued_requests USING (rid)
UNION
SELECT rid, instance, gid, 'hit', status_code, entry_rid
FROM ${cache_lookup} ANTI JOIN stubs USING (rid)
WHERE verdict = 'hit'
UNION
SELECT rid, instance, gid, if(planned, 'fetched', 'hit'), status_code, source_rid
FROM misses
WHERE answered
UNION
SELECT rid, instance, gid, 'no_response', NULL, NULL FROM misses WHERE NOT answered
