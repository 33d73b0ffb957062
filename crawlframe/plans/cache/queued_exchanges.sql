-- The queued requests, numbered within their key, with their responses.
SELECT request.*, good, row_number() OVER (PARTITION BY instance, gid ORDER BY ts, rid) AS step
FROM (SELECT DISTINCT rid, instance, gid, ts, max_age_s, serve_failures FROM queued_requests)
    AS request
LEFT JOIN ${first_responses} USING (rid)
