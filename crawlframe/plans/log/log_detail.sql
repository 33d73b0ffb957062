-- The decoded log row of every lookup by rid.
WITH decoded AS (
    SELECT instance, rid, url, status_code, agent AS user_agent,
        received ->> '$."Content-Type"[0]' AS content_type,
        coalesce(options ->> 'UaType', '') AS ua_type,
        coalesce(options ->> 'CacheFreshness', '') AS freshness,
        coalesce((options -> 'ForceUA') = 'true', false) AS force_ua,
        coalesce((options -> 'StickyCookies') = 'true', false) AS sticky_cookies,
        coalesce(proxy_host, '') AS proxy_host,
        coalesce(len(json_extract(snapshot, '$.Cookies.*[*]')), 0)::INT AS cookie_count,
        coalesce(array_to_string(try_cast(transfer_encoding AS JSON) ->> '$[*]', ','), '')
            AS transfer_encoding
    FROM (SELECT *, try_cast(options_json AS JSON) AS options FROM ${attempts})
)
SELECT lookup_id, lookup.rid, decoded.rid IS NOT NULL AS found, decoded.* EXCLUDE (instance, rid)
FROM log_lookups AS lookup
LEFT JOIN decoded ON decoded.instance = lookup.instance AND decoded.rid = lookup.rid
WHERE lookup.rid IS NOT NULL
