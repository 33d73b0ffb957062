-- Each key's captures, one step at a time, against an entry that fetches replace.
WITH RECURSIVE identified AS MATERIALIZED (
    SELECT rid, instance, gid, ts, max_age_s, serve_failures, (
        SELECT arg_min(status_code, priority) FROM intercept_rules AS rule
        WHERE coalesce(rule.method, '') IN ('', request.method)
            AND regexp_matches(url, url_regex) <> negate
    ) AS stub_status
    FROM ${request_ingest} AS request
    JOIN ${request_options} USING (rid)
    JOIN ${request_fingerprint} USING (rid, instance)
), requests AS MATERIALIZED (
    SELECT identified.*, {rid: rid, stored: ts, good: good, status: status_code} AS response,
        row_number() OVER (PARTITION BY instance, gid ORDER BY ts, rid) AS step
    FROM identified LEFT JOIN ${first_responses} USING (rid)
    WHERE stub_status IS NULL
), walk AS (
    SELECT instance, gid, 0::BIGINT AS step, '' AS rid, '' AS outcome,
        {rid: stored.rid, stored: stored_at, good: good, status: status_code} AS entry
    FROM requests LEFT JOIN ${current_entries} AS stored USING (instance, gid)
    WHERE requests.step = 1
    UNION ALL
    SELECT instance, gid, step, rid, outcome, if(outcome = 'fetched', response, entry)
    FROM (
        SELECT request.*, entry, CASE
            WHEN entry.rid IS NOT NULL AND (entry.good OR serve_failures) AND (
                max_age_s IS NULL OR max_age_s <> 0
                AND epoch_us(ts) - epoch_us(entry.stored) <= max_age_s * 1000000) THEN 'hit'
            WHEN response.status IS NOT NULL THEN 'fetched'
            ELSE 'no_response'
        END AS outcome
        FROM walk JOIN requests AS request
            ON request.instance = walk.instance AND request.gid = walk.gid
            AND request.step = walk.step + 1
    )
)
SELECT rid, instance, gid, outcome,
    if(outcome = 'no_response', NULL, entry.status) AS status_code,
    if(outcome = 'no_response', NULL, entry.rid) AS source_rid
FROM walk
WHERE step > 0
UNION ALL
SELECT rid, instance, gid, 'intercepted', stub_status, NULL
FROM identified
WHERE stub_status IS NOT NULL
