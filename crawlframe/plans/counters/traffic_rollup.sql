-- Logged traffic by instance, host and day, with all subtotals.
SELECT ['day', 'host', 'instance', 'all'][bit_count(grouping(instance, host, dt)) + 1] AS level,
    instance, host, dt, count(status_code) AS requests, count(*) - requests AS unanswered,
    count(*) FILTER (good) AS successful_requests,
    requests - successful_requests AS failed_requests,
    count(status_code) FILTER (cache_hit) AS cache_hits, count(DISTINCT gid) AS gids,
    cache_hits / nullif(requests, 0) AS hit_rate
FROM ${attempts}
GROUP BY ROLLUP (instance, host, dt)
