-- The six counters of each instance over a replayed crawl.
SELECT instance,
    count(*) FILTER (counted) AS requests,
    count(*) FILTER (counted AND good) AS successful_requests,
    count(*) FILTER (counted AND NOT good) AS failed_requests,
    count(*) FILTER (outcome = 'intercepted') AS intercepted_requests,
    count(*) FILTER (outcome = 'hit') AS cache_hits,
    count(*) FILTER (outcome = 'fetched') AS cache_sets
FROM (
    SELECT *, outcome IN ('hit', 'fetched') AS counted,
        status_code BETWEEN 200 AND 399 OR status_code = 404 AS good
    FROM ${crawl_replay}
)
GROUP BY instance
