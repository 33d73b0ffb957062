-- Runs of three or more blocked fetches of an instance on a host.
WITH fetches AS (
    SELECT *, count(*) FILTER (NOT refused) OVER in_order AS run,
        min(ts) FILTER (good) OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            AS next_success
    FROM ${attempts}
    WHERE fetched
    WINDOW in_order AS (PARTITION BY instance, host ORDER BY ts, rid)
)
SELECT first(rid ORDER BY ts, rid) AS first_rid, instance, host, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS fetches, min(next_success) AS recovered_at
FROM fetches
WHERE refused
GROUP BY instance, host, run
HAVING count(*) >= 3
