-- Per host, the queued requests by rule and cache verdict.
WITH judged AS (
    SELECT request.host, greatest(entry.response_length, 0) AS bytes,
        if(request.rid IN (SELECT rid FROM ${intercept_requests}), 'intercepted', verdict)
            AS verdict
    FROM (SELECT DISTINCT rid, host FROM queued_requests) AS request
    JOIN ${cache_lookup} USING (rid)
    LEFT JOIN ${current_entries} AS entry USING (instance, gid)
)
SELECT host, count(*) AS total,
    count(*) FILTER (verdict = 'intercepted') AS intercepted,
    count(*) FILTER (verdict = 'forced') AS forced,
    count(*) FILTER (verdict = 'absent') AS absent,
    count(*) FILTER (verdict = 'stale') AS stale,
    count(*) FILTER (verdict = 'failure') AS failure,
    count(*) FILTER (verdict = 'hit') AS hits,
    sum(if(verdict = 'hit', bytes, 0))::BIGINT AS bytes_saved
FROM judged
GROUP BY host
