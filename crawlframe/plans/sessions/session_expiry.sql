-- Each restored session, and whether it has been idle for over a week when the log ends.
WITH used AS (
    SELECT instance, session_id, max(ts) AS last_used_at,
        epoch_us((SELECT max(ts) FROM request_log)) - epoch_us(max(ts)) > 604800000000 AS expired
    FROM ${session_restore} JOIN request_log USING (instance, session_id)
    WHERE rid = last_rid OR NOT cache_hit
    GROUP BY instance, session_id
)
SELECT used.*, kept.* EXCLUDE (instance, session_id)
FROM used LEFT JOIN ${session_restore} AS kept
    ON used.instance = kept.instance AND used.session_id = kept.session_id AND NOT expired
