-- The queued requests that an allowed host or pattern lets in and no pattern denies.
WITH patterns AS ${list_entries}
SELECT DISTINCT rid, host, url,
    if(EXISTS (FROM crawl_starts WHERE list_contains(allowed_hosts, host)), 'host', 'pattern')
        AS allowed_by
FROM queued_requests
WHERE NOT EXISTS (FROM patterns WHERE list_name = 'deny' AND regexp_matches(url, value))
    AND (EXISTS (FROM crawl_starts WHERE list_contains(allowed_hosts, host))
        OR EXISTS (FROM patterns WHERE list_name = 'allow' AND regexp_matches(url, value)))
