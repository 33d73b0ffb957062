-- Each rid's earliest fetch result that has a status.
SELECT *, status_code BETWEEN 200 AND 399 OR status_code = 404 AS good
FROM fetch_results
WHERE status_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY response_ts, result_id) = 1
