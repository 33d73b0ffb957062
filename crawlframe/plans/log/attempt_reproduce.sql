-- Every looked-up attempt, with the cookies of its session's last readable snapshot before it.
WITH decoded AS (
    SELECT *, try_cast(options_json AS JSON) AS options,
        try_cast(snapshot ->> 'CreatedAt' AS TIMESTAMPTZ) AS created_at
    FROM ${attempts}
), followed AS (
    SELECT *, last_value(if(session_id <> '' AND created_at IS NOT NULL, snapshot, NULL) IGNORE NULLS)
        OVER (PARTITION BY instance, session_id ORDER BY ts, rid
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM decoded
), held AS (
    SELECT rid, string_agg((cookie.value ->> 'Name') || '=' || (cookie.value ->> 'Value'), '; '
        ORDER BY cookie.value ->> 'Name', cookie.value ->> 'Value') AS cookie
    FROM followed, json_each(earlier, '$.Cookies') AS jar, json_each(jar.value) AS cookie
    WHERE jar.key = host AND (options -> 'StickyCookies') = 'true'
    GROUP BY rid
)
SELECT lookup_id, rid, method, url, sha256(coalesce(request_body, ''::BLOB)) AS body_sha256,
    coalesce((options -> 'ForceUA') = 'true', false) AS force_ua,
    coalesce(options ->> 'UaType', '') AS ua_type,
    coalesce((options -> 'UseProxy') = 'true', false) AS use_proxy,
    coalesce((options -> 'StickyCookies') = 'true', false) AS sticky_cookies,
    coalesce((options -> 'StickyUA') = 'true', false) AS sticky_ua,
    coalesce(array_to_string(options ->> '$.IgnoreInterceptions[*]', ','), '') AS ignore_interceptions,
    coalesce((options -> 'IgnoreAllInterceptions') = 'true', false) AS ignore_all_interceptions,
    coalesce(options ->> 'CacheFreshness', '') AS cache_freshness,
    coalesce((options -> 'CacheServeFailures') = 'true', false) AS cache_serve_failures,
    nullif(snapshot ->> 'UserAgent', '') AS user_agent, proxy_host, created_at,
    coalesce(cookie, '') AS cookie
FROM log_lookups JOIN followed USING (instance, rid) LEFT JOIN held USING (rid)
