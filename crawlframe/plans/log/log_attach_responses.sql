-- Every log row with its own response, or with the one that fetchers reported.
SELECT rid, instance, 'kept' AS state, status_code, response_length, NULL AS result_id
FROM request_log
WHERE status_code IS NOT NULL
UNION
SELECT rid, instance, CASE
        WHEN result_id IS NOT NULL THEN 'attached'
        WHEN rid IN (SELECT rid FROM fetch_results) THEN 'error'
        ELSE 'pending'
    END, status_code, response_length, result_id
FROM (SELECT rid, instance FROM request_log WHERE status_code IS NULL)
LEFT JOIN ${first_responses} USING (rid)
