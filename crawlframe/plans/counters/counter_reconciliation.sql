-- Acknowledged flushes against answered log rows, by instance and day.
WITH reported AS (
    SELECT instance, timezone('UTC', flushed_at)::DATE AS dt, sum(requests) AS total,
        sum(failed_requests) AS failed, sum(cache_hits) AS hits
    FROM (SELECT DISTINCT * FROM counter_flushes WHERE acked)
    GROUP BY ALL
), logged AS (
    SELECT instance, dt, count(*) AS total, count(*) FILTER (NOT good) AS failed,
        count(*) FILTER (cache_hit) AS hits
    FROM ${attempts}
    WHERE status_code IS NOT NULL
    GROUP BY ALL
)
SELECT instance, dt,
    coalesce(reported.total, 0)::BIGINT AS reported_requests,
    coalesce(logged.total, 0) AS logged_requests,
    coalesce(reported.failed, 0)::BIGINT AS reported_failed,
    coalesce(logged.failed, 0) AS logged_failed,
    coalesce(reported.hits, 0)::BIGINT AS reported_hits,
    coalesce(logged.hits, 0) AS logged_hits,
    (reported_requests, reported_failed, reported_hits)
        = (logged_requests, logged_failed, logged_hits) AS agrees,
    (sum(reported_requests - logged_requests) OVER (PARTITION BY instance ORDER BY dt))::BIGINT
        AS running_gap
FROM reported FULL JOIN logged USING (instance, dt)
