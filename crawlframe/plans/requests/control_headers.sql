-- The control headers that count: those whose first value is not empty.
WITH entries AS (
    SELECT rid, unnest(headers) AS header, generate_subscripts(headers, 1) AS pos
    FROM (SELECT DISTINCT rid, headers FROM raw_requests)
)
SELECT rid, lower(header.name) AS name, arg_min(coalesce(header.value, ''), pos) AS value
FROM entries
WHERE lower(header.name) IN ('x-cp-ua-type', 'x-cp-session-id', 'x-cp-sticky-ua',
    'x-cp-sticky-cookies', 'x-cp-cache-serve-failures', 'x-cp-cache-freshness')
GROUP BY ALL
HAVING value <> ''
