-- Every capture's options, and how many named headers it has left.
WITH controls AS (
    SELECT rid, map(list(name), list(value)) AS sent,
        map(list(name), list(value IN ('1', 't', 'T', 'true', 'True', 'TRUE'))) AS flags
    FROM ${control_headers}
    GROUP BY rid
)
SELECT rid,
    coalesce(sent['x-cp-ua-type'], 'desktop') AS ua_type,
    sent['x-cp-session-id'] AS session_id,
    coalesce(flags['x-cp-sticky-ua'], true) AS sticky_ua,
    coalesce(flags['x-cp-sticky-cookies'], true) AS sticky_cookies,
    coalesce(flags['x-cp-cache-serve-failures'], false) AS serve_failures,
    CASE sent['x-cp-cache-freshness']
        WHEN 'now' THEN 0 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 WHEN 'week' THEN 604800
        ELSE try_cast(regexp_extract(sent['x-cp-cache-freshness'], '^\d{1,9}$') AS BIGINT)
    END AS max_age_s,
    coalesce(len([
        h FOR h IN headers IF h.name <> '' AND sent[lower(h.name)] IS NULL
    ]), 0)::INT AS headers_left
FROM (SELECT DISTINCT rid, headers FROM raw_requests)
LEFT JOIN controls USING (rid)
