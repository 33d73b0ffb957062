-- Every request of a session with its number, the session's creator and the cookies it sends.
SELECT rid, instance, session_id, row_number() OVER in_order AS seq,
    first_value(rid) OVER in_order AS creator_rid,
    first_value(ts) OVER in_order AS created_at, cookie
FROM (SELECT DISTINCT rid, instance, session_id, ts FROM queued_requests WHERE session_id <> '')
JOIN ${cookie_attach} USING (rid)
WINDOW in_order AS (PARTITION BY instance, session_id ORDER BY ts, rid)
