-- The attempts on each host by how many fell into the minute that ends with them.
WITH loads AS (
    SELECT host, ts, status_code = 429 AS throttled,
        count(*) OVER (PARTITION BY host ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
            AS in_minute
    FROM ${attempts}
    WHERE NOT cache_hit
)
SELECT host, count(*) AS attempts, max(in_minute) AS peak_load,
    first(ts ORDER BY in_minute DESC, ts) AS peak_at,
    count(*) FILTER (in_minute > 10) AS fast_attempts,
    count(*) FILTER (in_minute > 10 AND throttled) AS fast_throttled,
    count(*) FILTER (in_minute <= 10 AND throttled) AS slow_throttled
FROM loads
GROUP BY host
