-- The keys with attempts after their last success.
WITH failing AS (
    SELECT *, max(ts) FILTER (good) OVER (PARTITION BY instance, gid) AS last_success_at
    FROM ${attempts}
    QUALIFY NOT bool_or(good) OVER (PARTITION BY instance, gid ORDER BY ts DESC, rid DESC)
)
SELECT instance, gid, rid AS last_rid, method, url, status_code AS last_status,
    count(*) OVER of_key AS failures, min(ts) OVER of_key AS failing_since, last_success_at
FROM failing
WINDOW of_key AS (PARTITION BY instance, gid)
QUALIFY row_number() OVER (of_key ORDER BY ts DESC, rid DESC) = 1
