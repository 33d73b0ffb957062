-- The counters of each instance once all captures have been served.
SELECT instance,
    count(*) FILTER (counted) AS requests,
    count(*) FILTER (counted AND good) AS successful_requests,
    count(*) FILTER (counted AND NOT good) AS failed_requests,
    count(*) FILTER (outcome = 'intercepted') AS intercepted_requests,
    count(*) FILTER (outcome = 'hit') AS cache_hits,
    count(*) FILTER (outcome = 'fetched') AS cache_sets,
    count(*) FILTER (outcome = 'no_response') AS unanswered,
    count(*) FILTER (outcome IS NULL) AS rejected
FROM (
    SELECT *, outcome IN ('hit', 'fetched') AS counted,
        status_code BETWEEN 200 AND 399 OR status_code = 404 AS good
    FROM (SELECT DISTINCT rid, instance FROM raw_requests)
    LEFT JOIN ${serve_requests} USING (rid, instance)
)
GROUP BY instance
