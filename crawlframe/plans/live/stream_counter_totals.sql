-- Each instance's snapshot plus its answered attempts after it.
WITH joined AS (
    SELECT *, status_code IS NOT NULL AND coalesce(ts > updated_at, true) AS counts
    FROM ${attempts} FULL JOIN ${instance_snapshot_ingest} USING (instance)
)
SELECT instance,
    coalesce(max(requests), 0) + count(*) FILTER (counts) AS requests,
    coalesce(max(successful_requests), 0) + count(*) FILTER (counts AND good)
        AS successful_requests,
    coalesce(max(failed_requests), 0) + count(*) FILTER (counts AND NOT good) AS failed_requests,
    coalesce(max(intercepted_requests), 0) AS intercepted_requests,
    coalesce(max(cache_hits), 0) + count(*) FILTER (counts AND cache_hit) AS cache_hits,
    coalesce(max(cache_sets), 0) + count(*) FILTER (counts AND NOT cache_hit) AS cache_sets
FROM joined
GROUP BY instance
