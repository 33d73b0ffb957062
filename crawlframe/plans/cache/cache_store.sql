-- Each key's entry once the fetched responses have been added to the cache.
WITH versions AS (
    SELECT instance, gid, rid, stored_at, status_code, false AS added FROM cache_versions
    UNION
    SELECT instance, gid, rid, response_ts, status_code, true
    FROM queued_requests JOIN ${first_responses} USING (rid) ANTI JOIN cache_versions USING (rid)
)
SELECT instance, gid, rid, stored_at, status_code, count(*) OVER of_key AS versions,
    CASE WHEN bool_and(added) OVER of_key THEN 'inserted' WHEN added THEN 'updated'
        ELSE 'unchanged' END AS action
FROM versions
WINDOW of_key AS (PARTITION BY instance, gid)
QUALIFY row_number() OVER (of_key ORDER BY stored_at DESC, rid DESC) = 1
