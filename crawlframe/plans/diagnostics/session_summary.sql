-- The traffic, proxies and agents of each named session.
SELECT instance, session_id, count(*) AS attempts, count(*) FILTER (cache_hit) AS hits,
    count(*) FILTER (NOT good) AS problems, count(DISTINCT host) AS hosts, min(ts) AS first_ts,
    max(ts) AS last_ts, last(url ORDER BY ts, rid) AS last_url,
    count(DISTINCT proxy_url) FILTER (NOT cache_hit) AS proxies,
    count(DISTINCT nullif(agent, '')) FILTER (NOT cache_hit) AS user_agents,
    proxies <= 1 AND user_agents <= 1 AS stayed_sticky
FROM ${attempts}
WHERE session_id <> ''
GROUP BY instance, session_id
