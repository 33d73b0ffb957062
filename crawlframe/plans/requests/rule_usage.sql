-- What every rule matches and wins among the logged attempts.
WITH matches AS (
    SELECT priority, host, if(cache_hit, 0, greatest(response_length, 0)) AS bytes,
        priority = min(priority) OVER (PARTITION BY rid) AS wins
    FROM (SELECT DISTINCT * FROM request_log) AS attempt
    JOIN intercept_rules AS rule
        ON coalesce(rule.method, '') IN ('', attempt.method)
        AND regexp_matches(url, url_regex) <> negate
)
SELECT priority, rule_name, count(wins) AS matched, count(*) FILTER (wins) AS won,
    count(DISTINCT host) FILTER (wins) AS hosts,
    coalesce(sum(bytes) FILTER (wins), 0)::BIGINT AS bytes_avoided,
    CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'active' END AS state
FROM intercept_rules LEFT JOIN matches USING (priority)
GROUP BY priority, rule_name
