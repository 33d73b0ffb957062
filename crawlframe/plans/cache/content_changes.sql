-- The runs of equal bodies among each key's versions with status 200.
WITH marked AS (
    SELECT *, sha256(coalesce(response_body, ''::BLOB)) AS body_sha256,
        body_sha256 IS DISTINCT FROM
            lag(body_sha256) OVER (PARTITION BY instance, gid ORDER BY stored_at, rid) AS opens
    FROM (SELECT DISTINCT * FROM cache_versions WHERE status_code = 200)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY instance, gid ORDER BY stored_at, rid)
        AS period_no
    FROM marked
)
SELECT instance, gid, period_no, body_sha256, min(stored_at) AS valid_from,
    lead(min(stored_at)) OVER (PARTITION BY instance, gid ORDER BY period_no) AS valid_to,
    count(*) AS versions, sum(if(opens, 0, greatest(response_length, 0)))::BIGINT AS wasted_bytes
FROM numbered
GROUP BY instance, gid, period_no, body_sha256
