-- The small wiki pages that were fetched between two times.
SELECT DISTINCT rid, instance, ts, url, status_code, response_length
FROM request_log
WHERE ts BETWEEN TIMESTAMPTZ '2024-03-11T00:00:00Z' AND TIMESTAMPTZ '2024-03-28T12:00:00+02:00'
    AND response_length BETWEEN 0 AND 50000
    AND contains(url, '/wiki/') AND status_code <> 404 AND NOT cache_hit AND method = 'GET'
