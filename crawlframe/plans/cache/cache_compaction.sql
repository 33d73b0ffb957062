-- The versions that were not yet superseded seven days before the latest one.
SELECT rid, instance, gid, stored_at, lead(rid) OVER in_order IS NULL AS is_current,
    coalesce(octet_length(response_body), 0) AS body_bytes
FROM (SELECT DISTINCT * FROM cache_versions)
WINDOW in_order AS (PARTITION BY instance, gid ORDER BY stored_at, rid)
QUALIFY is_current OR lead(stored_at) OVER in_order > max(stored_at) OVER () - INTERVAL 168 HOUR
