-- The answered log rows that a lookup names by rid, or as the newest of a gid.
WITH answered AS (
    SELECT *,
        row_number() OVER (PARTITION BY instance, gid ORDER BY ts DESC, rid DESC) = 1 AS newest
    FROM (SELECT DISTINCT * FROM request_log WHERE status_code IS NOT NULL)
), selected AS (
    SELECT * FROM answered SEMI JOIN log_lookups USING (instance, rid)
    UNION
    SELECT * FROM answered SEMI JOIN log_lookups USING (instance, gid) WHERE newest
)
SELECT rid, instance,
    '/requests/' || rid || '/content' || regexp_replace(url, '^\w+://[^/?#]*', '') AS content_path,
    concat(proto, ' ', status) AS status_line,
    coalesce(octet_length(response_body), 0) AS body_bytes,
    sha256(coalesce(response_body, ''::BLOB)) AS body_sha256
FROM selected
