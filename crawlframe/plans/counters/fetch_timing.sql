-- Latency percentiles and the most concurrent fetches of each host.
WITH fetches AS (
    SELECT host, ts, response_ts, epoch_us(response_ts) - epoch_us(ts) AS latency
    FROM (SELECT DISTINCT rid, host, ts FROM queued_requests) JOIN ${first_responses} USING (rid)
    WHERE latency > 0
), loads AS (
    SELECT *, (
        SELECT count(*) FROM fetches AS other
        WHERE other.host = own.host AND other.ts <= own.ts AND own.ts < other.response_ts
    ) AS in_flight
    FROM fetches AS own
)
SELECT host, count(*) AS fetches,
    list(latency ORDER BY latency)[(count(*) + 1) // 2] AS p50_us,
    list(latency ORDER BY latency)[(count(*) * 95 + 99) // 100] AS p95_us,
    count(*) FILTER (latency > 120000000) AS over_timeout, max(in_flight) AS peak_in_flight
FROM loads
GROUP BY host
