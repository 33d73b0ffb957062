-- The newest fetch of each host's numbered pages.
SELECT host || '/quotes-' || split_part(url, '/', -2) || '.html' AS file_path, url, page_id,
    strlen(coalesce(body, '')) AS file_bytes, sha256(coalesce(body, '')) AS file_sha256,
    count(*) OVER (PARTITION BY file_path) - 1 AS overwritten
FROM (SELECT DISTINCT * FROM crawled_pages)
WHERE status_code = 200 AND regexp_matches(url, '/page/\d+/$')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, page_id DESC) = 1
