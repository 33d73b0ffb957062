-- Final streaks of blocked fetches during which the host served another proxy.
WITH fetches AS (
    SELECT proxy_host, host, ts, good, refused, row_number() OVER (ORDER BY ts, rid) AS step
    FROM ${attempts}
    WHERE fetched AND proxy_url IS NOT NULL
), streaks AS (
    SELECT proxy_host, host, count(*) AS streak, min(ts) AS banned_since, max(ts) AS last_tried_at,
        min(step) AS first_step
    FROM (
        SELECT * FROM fetches
        QUALIFY step > max(if(refused, 0, step)) OVER (PARTITION BY proxy_host, host)
    )
    GROUP BY ALL
    HAVING streak >= 3
)
SELECT streaks.* EXCLUDE (first_step), count(*) AS other_successes
FROM streaks JOIN fetches AS other
    ON other.host = streaks.host AND other.proxy_host <> streaks.proxy_host
    AND other.good AND other.step > first_step
GROUP BY ALL
