-- Each instance's snapshot, its later acknowledged flushes and any pending last one.
WITH snapshots AS ${instance_snapshot_ingest}, flushes AS (
    SELECT flush.*, coalesce(flushed_at > updated_at, true) AND (acked OR row_number() OVER (
        PARTITION BY instance ORDER BY flushed_at DESC, flush_id DESC) = 1) AS counts
    FROM (SELECT DISTINCT * FROM counter_flushes) AS flush LEFT JOIN snapshots USING (instance)
), parts AS (
    SELECT *, true AS counts, true AS acked FROM snapshots UNION ALL BY NAME SELECT * FROM flushes
), totals AS (
    SELECT instance, coalesce(sum(COLUMNS('requests$|^cache_')) FILTER (counts), 0)::BIGINT,
        bool_or(counts AND NOT acked) AS has_pending
    FROM parts
    GROUP BY instance
)
SELECT *, format('{:,}', requests) AS requests_text FROM totals
