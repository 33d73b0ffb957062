-- The headers and session cookies of every attempt that a lookup names.
WITH found AS (
    SELECT * FROM ${attempts} SEMI JOIN log_lookups USING (instance, rid)
), sides AS (
    SELECT rid, instance, 'request' AS part, try_cast(request_headers AS JSON) AS fields FROM found
    UNION ALL
    SELECT rid, instance, 'response', received FROM found
)
SELECT rid, instance, part,
    (row_number() OVER (PARTITION BY rid, part ORDER BY field.id, item.id))::INT AS pos,
    field.key AS name, item.value ->> '$' AS value
FROM sides, json_each(fields) AS field, json_each(field.value) AS item
WHERE field.type = 'ARRAY'
UNION ALL
SELECT rid, instance, 'cookie', (row_number() OVER (
        PARTITION BY rid ORDER BY jar.key, cookie.value ->> 'Name', cookie.value ->> 'Value'
    ))::INT, jar.key || ' ' || (cookie.value ->> 'Name'), cookie.value ->> 'Value'
FROM found, json_each(snapshot, '$.Cookies') AS jar, json_each(jar.value) AS cookie
