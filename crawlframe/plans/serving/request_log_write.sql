-- The log's days once a replayed crawl has been appended.
WITH whole_log AS (
    SELECT rid, instance, ts, cache_hit, status_code, false AS added FROM request_log
    UNION
    SELECT rid, instance, ts, outcome = 'hit', status_code, true
    FROM ${crawl_replay} JOIN queued_requests USING (rid, instance)
    ANTI JOIN request_log USING (rid)
    WHERE outcome <> 'intercepted'
)
SELECT instance, timezone('UTC', ts)::DATE AS dt, count(*) AS attempts,
    count(*) FILTER (added) AS appended, count(*) FILTER (cache_hit) AS hits,
    count(*) - count(status_code) AS unanswered, min(rid) AS first_rid, max(rid) AS last_rid
FROM whole_log
GROUP BY ALL
