-- Every capture with the reason for rejecting it, or with its URL and sizes.
WITH captures AS (
    SELECT DISTINCT * REPLACE (if(tunnelled, 'https', lower(scheme)) AS scheme) FROM raw_requests
), checked AS (
    SELECT *, CASE
        WHEN regexp_full_match(method, '[A-Za-z]+') IS NOT TRUE THEN 'method'
        WHEN (scheme IN ('http', 'https')) IS NOT TRUE THEN 'scheme'
        WHEN regexp_full_match(host, '([\w.-]+|\[[[:xdigit:]:]+\])(:\d+)?') IS NOT TRUE THEN 'host'
        WHEN regexp_full_match(target, '/[^ [:cntrl:]]*') IS NOT TRUE THEN 'target'
    END AS reject_reason, reject_reason IS NULL AS good
    FROM captures
)
SELECT rid, instance,
    make_timestamptz((ts_ns - (ts_ns % 1000 + 1000) % 1000) // 1000) AS ts,
    reject_reason,
    if(good, method, NULL) AS method,
    if(good, scheme || '://' || checked.host || target, NULL) AS url,
    if(good, lower(trim(regexp_replace(checked.host, ':\d+$', ''), '[]')), NULL) AS host,
    if(good, coalesce(list_unique([lower(h.name) FOR h IN headers IF h.name <> '']), 0), NULL)::INT
        AS header_names,
    if(good, coalesce(octet_length(body), 0), NULL) AS body_length
FROM checked
