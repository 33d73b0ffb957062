-- The counters of each instance and five-second window that has an answered attempt.
SELECT instance, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS window_end,
    count(*) AS requests, count(*) FILTER (good) AS successful_requests,
    count(*) FILTER (NOT good) AS failed_requests, count(*) FILTER (cache_hit) AS cache_hits,
    count(*) FILTER (NOT cache_hit) AS cache_sets
FROM ${attempts}
WHERE status_code IS NOT NULL
GROUP BY ALL
