-- The newest usable payload of each instance.
WITH fields AS (
    SELECT feed_id, field.key AS name,
        if(field.type = 'VARCHAR', field.value ->> '$', NULL) AS text,
        try_cast(if(field.type LIKE '%BIGINT', field.value, NULL) AS BIGINT) AS number,
        coalesce(
            try(make_timestamptz(number * if(number >= 32535216000, 1000, 1000000))),
            try_cast(regexp_extract(
                text, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
            ) AS TIMESTAMPTZ)
        ) AS instant
    FROM instance_feed, json_each(try_cast(payload AS JSON)) AS field
), snapshots AS (
    SELECT max(text) FILTER (name = 'name') AS instance, feed_id,
        max(number) FILTER (name = 'id') AS instance_id,
        max(text) FILTER (name = 'description') AS description,
        max(instant) FILTER (name = 'created_at') AS created_at,
        max(instant) FILTER (name = 'updated_at') AS updated_at,
        coalesce(max(number) FILTER (name = 'requests'), 0) AS requests,
        coalesce(max(number) FILTER (name = 'successful_requests'), 0) AS successful_requests,
        coalesce(max(number) FILTER (name = 'failed_requests'), 0) AS failed_requests,
        coalesce(max(number) FILTER (name = 'intercepted_requests'), 0) AS intercepted_requests,
        coalesce(max(number) FILTER (name = 'cache_hits'), 0) AS cache_hits,
        coalesce(max(number) FILTER (name = 'cache_sets'), 0) AS cache_sets
    FROM fields
    GROUP BY feed_id
)
SELECT * FROM snapshots
WHERE instance <> '' AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance ORDER BY updated_at DESC, feed_id DESC) = 1
