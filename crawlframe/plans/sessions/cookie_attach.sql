-- For every request, the last earlier write of each cookie in its jar.
WITH requests AS (
    SELECT DISTINCT rid, instance, session_id, host, ts, sticky_cookies FROM queued_requests
), in_force AS (
    SELECT request.rid, name, value
    FROM requests AS request JOIN ${cookie_writes} AS written USING (instance, session_id, host)
    WHERE sticky_cookies AND (written.ts, written.rid) < (request.ts, request.rid)
    QUALIFY NOT deletes AND row_number() OVER (
        PARTITION BY request.rid, name ORDER BY written.ts DESC, written.rid DESC, pos DESC) = 1
)
SELECT rid, coalesce(string_agg(name || '=' || value, '; ' ORDER BY name), '') AS cookie,
    count(name)::INT AS cookie_count
FROM requests LEFT JOIN in_force USING (rid)
GROUP BY rid
