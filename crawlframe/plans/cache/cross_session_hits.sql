-- Hits whose last earlier fetch was made in another session.
WITH sourced AS (
    SELECT *, last_value(if(fetched, {rid: rid, ts: ts, session_id: session_id}, NULL) IGNORE NULLS)
        OVER (PARTITION BY instance, gid ORDER BY ts, rid) AS source
    FROM ${attempts}
)
SELECT rid, instance, nullif(session_id, '') AS session_id, source.rid AS source_rid,
    source.session_id AS source_session_id, epoch_us(ts) - epoch_us(source.ts) AS age_us,
    coalesce(json_array_length(received, '$."Set-Cookie"'), 0)::INT AS cookies_exposed
FROM sourced
WHERE cache_hit AND source.session_id NOT IN ('', coalesce(session_id, ''))
