-- The distinct log rows, with the facts and the decoded JSON that many reports use.
SELECT *, timezone('UTC', ts)::DATE AS dt,
    coalesce(status_code::VARCHAR, 'none') AS code,
    coalesce(status_code BETWEEN 200 AND 399 OR status_code = 404, false) AS good,
    coalesce(status_code IN (403, 429), false) AS refused,
    NOT cache_hit AND status_code IS NOT NULL AS fetched,
    try_cast(response_headers AS JSON) AS received,
    try_cast(session_json AS JSON) AS snapshot,
    try_cast(request_headers AS JSON) ->> '$."User-Agent"[0]' AS agent,
    nullif(snapshot ->> 'ProxyURL', '') AS proxy_url,
    lower(trim(regexp_extract(proxy_url, '//(?:[^/]*@)?(\[.*\]|[^:/]*)', 1), '[]')) AS proxy_host
FROM (SELECT DISTINCT * FROM request_log)
