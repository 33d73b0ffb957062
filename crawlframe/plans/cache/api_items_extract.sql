-- The items in the cache entries that are well-formed JSON with status 200.
WITH bodies AS (
    SELECT instance, gid, rid,
        try_cast(try(decode(response_body)) AS JSON) -> '$.items[*]' AS items,
        [h.value FOR h IN response_headers IF lower(h.name) = 'content-type'][1] AS content_type
    FROM ${current_entries}
    WHERE status_code = 200
), items AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS pos
    FROM bodies
    WHERE lower(trim(split_part(content_type, ';', 1), ' ')) = 'application/json'
)
SELECT instance, gid, pos, rid,
    if(json_type(item, '$.sku') = 'VARCHAR', item ->> '$.sku', NULL) AS sku,
    try_cast(if(json_type(item, '$.cents') LIKE '%BIGINT', item ->> '$.cents', NULL) AS BIGINT)
        AS cents,
    coalesce(array_to_string(item ->> '$.tags[*]', '|'), '') AS tags
FROM items
