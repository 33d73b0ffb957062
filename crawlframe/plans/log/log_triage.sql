-- The attempts of each instance, host and status code.
SELECT instance, host, code,
    CASE WHEN good THEN 'success' WHEN code = 'none' THEN 'no_response' ELSE 'failure' END AS label,
    count(*) AS attempts, count(*) FILTER (cache_hit) AS from_cache, count(DISTINCT gid) AS gids,
    min(ts) AS first_ts, max(ts) AS last_ts, last(rid ORDER BY ts, rid) AS last_rid
FROM ${attempts}
GROUP BY ALL
