-- Each failed attempt between its last good version and its next successful fetch.
WITH failed AS (
    SELECT *, lead(if(fetched AND good, {rid: rid, ts: ts}, NULL) IGNORE NULLS)
        OVER (PARTITION BY instance, gid ORDER BY ts, rid) AS recovery
    FROM ${attempts}
    QUALIFY NOT good
), good_versions AS (
    SELECT * FROM cache_versions WHERE status_code BETWEEN 200 AND 399 OR status_code = 404
)
SELECT failed.rid, failed.instance, failed.gid, failed.status_code, version.rid AS last_good_rid,
    stored_at AS last_good_at, recovery.rid AS recovered_rid,
    epoch_us(recovery.ts) - epoch_us(ts) AS recovery_us
FROM failed LEFT JOIN good_versions AS version
    ON version.instance = failed.instance AND version.gid = failed.gid AND stored_at <= ts
QUALIFY row_number() OVER (PARTITION BY failed.rid ORDER BY stored_at DESC, version.rid DESC) = 1
