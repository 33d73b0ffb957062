-- One readable line per attempt.
WITH parts AS (
    SELECT *, if(cache_hit, 'HIT', 'MISS') AS cache,
        regexp_extract(url, '(?s)^\w+://(?:[^/?#]*@)?([^/?#]*)(?:.*/)?(.*)', ['site', 'tail'])
            AS part,
        (length(response_length::VARCHAR) - 1) // 3 AS unit,
        (response_length::HUGEINT * 1000 // (1000 ** unit)::HUGEINT + 5) // 10 AS hundredths
    FROM ${attempts}
)
SELECT rid, status_code, method, session_id,
    left(if(part.tail = '', part.site, part.tail), 120) AS short_name,
    left(regexp_extract(gid, '-([[:alnum:]]*)$', 1), 5) AS short_gid,
    cache,
    if(response_length < 1000, response_length || ' B',
        hundredths // 100 || '.' || right(hundredths::VARCHAR, 2) || ' ' || 'kMGTPE'[unit] || 'B')
        AS size_text,
    strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS time_text,
    rpad(cache, 4, ' ') || ' ' || gid || ' ' || method || ' ' || url || ' ' || status_code
        AS summary
FROM parts
