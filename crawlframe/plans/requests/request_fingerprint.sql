-- The checksum of every good capture.
WITH captures AS (
    SELECT DISTINCT rid, headers, body FROM raw_requests
), entries AS (
    SELECT rid, lower(unnest(headers).name) AS name, coalesce(unnest(headers).value, '') AS value,
        generate_subscripts(headers, 1) AS pos
    FROM captures
), lines AS (
    SELECT rid, name || ':' || string_agg(value, ',' ORDER BY pos) AS line
    FROM entries ANTI JOIN ${control_headers} USING (rid, name)
    WHERE name NOT IN ('', 'proxy-connection', 'user-agent')
    GROUP BY rid, name
), texts AS (
    SELECT rid, string_agg(line, chr(10) ORDER BY line) AS header_text FROM lines GROUP BY rid
)
SELECT rid, instance, host || '-' || sha256(concat_ws(chr(10), method, url, ua_type,
    sha256(coalesce(header_text, '')), sha256(coalesce(body, ''::BLOB)))) AS gid
FROM ${request_ingest}
JOIN ${request_options} USING (rid)
JOIN captures USING (rid)
LEFT JOIN texts USING (rid)
WHERE reject_reason IS NULL
