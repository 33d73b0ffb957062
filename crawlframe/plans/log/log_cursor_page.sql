-- The newest page of the default instance.
WITH attempts AS (
    SELECT * FROM ${attempts} WHERE instance = 'default'
), page AS (
    SELECT rid, ts, gid, session_id, cache_hit, method, url, status_code, response_length
    FROM attempts ORDER BY rid DESC LIMIT 100
)
SELECT *, NULL::VARCHAR AS start_after,
    if((SELECT count(*) FROM attempts) > 100, min(rid) OVER (), NULL) AS end_before
FROM page
