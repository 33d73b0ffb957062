-- Every queued request with its earliest response within 120 seconds.
SELECT request.rid, instance, result_id, status_code,
    epoch_us(response_ts) - epoch_us(ts) AS latency_us, result_id IS NULL AS timed_out
FROM queued_requests AS request
LEFT JOIN fetch_results AS result
    ON result.rid = request.rid AND status_code IS NOT NULL
    AND response_ts BETWEEN ts AND ts + INTERVAL 120 SECOND
QUALIFY row_number() OVER (PARTITION BY request.rid ORDER BY response_ts, result_id) = 1
