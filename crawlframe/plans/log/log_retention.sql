-- Each instance's days, of which the last 14 keep their rows.
SELECT instance, dt, dt < max(dt) OVER () - 13 AS expired, count(*) AS attempts,
    count(*) FILTER (cache_hit) AS hits, count(*) FILTER (NOT good) AS problems,
    if(expired, 0, attempts) AS rows_left
FROM ${attempts}
GROUP BY instance, dt
