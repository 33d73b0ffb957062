-- Each agent's blocked fetches against the block rates of the hosts it visited.
WITH fetches AS (
    SELECT *, avg(refused::INT) OVER (PARTITION BY host) AS host_rate
    FROM ${attempts}
    WHERE fetched AND agent <> ''
)
SELECT agent AS user_agent, count(*) AS fetches, count(*) FILTER (refused) AS blocked,
    count(DISTINCT host) AS hosts, sum(host_rate) AS expected_blocked,
    blocked / nullif(expected_blocked, 0) AS block_ratio
FROM fetches
GROUP BY agent
