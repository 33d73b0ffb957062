-- Days on which a host's share of bad attempts was a quarter above that of the week before.
WITH codes AS (
    SELECT host, dt, code, good, count(*) AS n FROM ${attempts} WHERE NOT cache_hit GROUP BY ALL
), days AS (
    SELECT host, dt, sum(n)::BIGINT AS attempts, sum(if(good, 0, n))::BIGINT AS bad,
        first(code ORDER BY good, n DESC, code) AS top_code
    FROM codes
    GROUP BY ALL
)
SELECT today.host, today.dt, today.attempts, today.bad, sum(base.attempts)::BIGINT AS base_attempts,
    sum(base.bad)::BIGINT AS base_bad, today.top_code
FROM days AS today JOIN days AS base
    ON base.host = today.host AND today.dt - base.dt BETWEEN 1 AND 7
GROUP BY ALL
HAVING today.attempts >= 5 AND base_attempts >= 10
    AND 4 * today.bad * base_attempts >= today.attempts * (4 * base_bad + base_attempts)
