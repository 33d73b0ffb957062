WITH versions AS (
    SELECT DISTINCT rid, instance, gid, stored_at, status_code, response_body FROM cache_versions
), fetches AS (
    SELECT DISTINCT rid, instance, gid, ts, status_code, proto, status, response_body,
           coalesce(try(json_type(response_headers)) = 'OBJECT', false) AS readable,
           coalesce(array_to_string(try(from_json(transfer_encoding, '["VARCHAR"]')), ','), '')
               AS transfer_encoding
    FROM request_log
    WHERE NOT cache_hit AND status_code IS NOT NULL
), mended AS (
    SELECT v.*, if(f.rid IS NULL, 'kept', 'completed') AS action, proto, status, transfer_encoding
    FROM versions v LEFT JOIN fetches f USING (rid, instance, gid, status_code)
    UNION ALL BY NAME
    SELECT * EXCLUDE (ts, readable), ts AS stored_at, 'restored' AS action
    FROM fetches ANTI JOIN versions USING (rid)
    WHERE readable
)
SELECT rid, instance, gid, stored_at, action, status_code, proto, status, transfer_encoding,
       sha256(coalesce(response_body, ''::BLOB)) AS body_sha256,
       row_number() OVER (PARTITION BY instance, gid ORDER BY stored_at DESC, rid DESC) = 1
           AS is_current
FROM mended
