-- Ten-minute windows with five or more fetches, at least half of them blocked.
SELECT instance, host, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(shift) AS window_start,
    count(*) AS fetches, count(*) FILTER (refused) AS blocked,
    min(ts) FILTER (refused) AS first_blocked_at
FROM ${attempts}, unnest([0, 5]) AS shifts(shift)
WHERE fetched
GROUP BY ALL
HAVING fetches >= 5 AND 2 * blocked >= fetches
