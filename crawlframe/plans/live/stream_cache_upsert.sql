-- Each key's newest version and the time of its first.
SELECT instance, gid, rid, stored_at, status_code, response_length,
    sha256(coalesce(response_body, ''::BLOB)) AS body_sha256,
    min(stored_at) OVER of_key AS first_stored_at
FROM cache_versions
WINDOW of_key AS (PARTITION BY instance, gid)
QUALIFY row_number() OVER (of_key ORDER BY stored_at DESC, rid DESC) = 1
