-- How the attempts through each used or listed proxy ended.
WITH pool AS (
    SELECT DISTINCT true AS listed,
        lower(trim(regexp_extract(value, '//(?:[^/]*@)?(\[.*\]|[^:/]*)', 1), '[]')) AS proxy_host
    FROM ${list_entries}
    WHERE list_name = 'proxies'
)
SELECT proxy_host, listed IS NOT NULL AS in_pool, count(rid) AS attempts,
    count(rid) FILTER (good) AS successes, count(rid) FILTER (refused) AS blocked,
    count(rid) - count(status_code) AS unanswered,
    count(DISTINCT (instance, session_id)) FILTER (session_id <> '') AS sessions,
    successes / nullif(attempts, 0) AS success_rate
FROM (SELECT * FROM ${attempts} WHERE NOT cache_hit AND proxy_url IS NOT NULL)
FULL JOIN pool USING (proxy_host)
GROUP BY proxy_host, listed
