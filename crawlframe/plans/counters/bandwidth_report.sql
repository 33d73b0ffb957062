-- Bytes fetched and saved by instance and media type.
SELECT instance,
    coalesce(nullif(lower(trim(split_part(received ->> '$."Content-Type"[0]', ';', 1), ' ')), ''),
        'unknown') AS media_type,
    count(*) FILTER (NOT cache_hit) AS fetches, count(*) FILTER (cache_hit) AS hits,
    sum(if(cache_hit, 0, greatest(response_length, 0)))::BIGINT AS bytes_fetched,
    sum(if(cache_hit, greatest(response_length, 0), 0))::BIGINT AS bytes_saved,
    count(*) FILTER (response_length IS NULL OR response_length < 0) AS unknown_lengths,
    bytes_fetched / nullif(sum(bytes_fetched) OVER (PARTITION BY instance), 0) AS share
FROM ${attempts}
WHERE status_code IS NOT NULL
GROUP BY instance, media_type
