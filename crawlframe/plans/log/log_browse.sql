-- Every search against every log row of its instance, cut to the 100 nearest its cursor.
WITH matches AS (
    SELECT lookup_id, attempt.rid, status_code, count(*) OVER of_search > 100 AS has_more
    FROM (SELECT lookup_id, instance, filters AS f FROM log_lookups WHERE filters IS NOT NULL)
    JOIN (SELECT DISTINCT * FROM request_log) AS attempt USING (instance)
    WHERE (f.from_length IS NULL OR response_length >= f.from_length)
        AND (f.to_length IS NULL OR response_length <= f.to_length)
        AND (f.from_time IS NULL OR ts >= f.from_time)
        AND (f.to_time IS NULL OR ts <= f.to_time)
        AND (f.cache_hit IS NULL OR cache_hit = f.cache_hit)
        AND contains(url, coalesce(f.url, ''))
        AND coalesce(f.gid, '') IN ('', gid)
        AND coalesce(f.session_id, '') IN ('', session_id)
        AND coalesce(f.method, '') IN ('', method)
        AND (coalesce(f.code, '') IN ('', status_code::VARCHAR)
            OR f.code LIKE '!%' AND f.code <> '!' || status_code)
        AND (coalesce(f.start_after, '') = '' OR rid > f.start_after)
        AND (coalesce(f.end_before, '') = '' OR rid < f.end_before)
    WINDOW of_search AS (PARTITION BY lookup_id)
    QUALIFY if(f.start_after <> '', row_number() OVER (of_search ORDER BY rid),
        row_number() OVER (of_search ORDER BY rid DESC)) <= 100
)
SELECT lookup_id, (row_number() OVER (PARTITION BY lookup_id ORDER BY rid DESC))::INT AS pos, rid,
    status_code, has_more
FROM matches
