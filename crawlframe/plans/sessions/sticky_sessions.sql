-- Every cache miss with the first miss of its session.
WITH misses AS (
    SELECT DISTINCT * FROM queued_requests
    WHERE rid IN (SELECT rid FROM ${cache_lookup} WHERE verdict <> 'hit')
)
SELECT rid, instance, session_id, first_value(rid) OVER in_order AS creator_rid,
    first_value(ts) OVER in_order AS created_at,
    first_value(force_ua AND sticky_ua) OVER in_order AS ua_pinned,
    row_number() OVER in_order AS seq
FROM misses
WHERE session_id <> ''
WINDOW in_order AS (PARTITION BY instance, session_id ORDER BY ts, rid)
UNION ALL BY NAME
SELECT rid, instance FROM misses WHERE coalesce(session_id, '') = ''
