-- Equal requests with several fingerprints, and the header names that vary among them.
WITH requests AS (
    SELECT DISTINCT *, sha256(coalesce(body, ''::BLOB)) AS body_sha256 FROM queued_requests
), splits AS (
    SELECT instance, method, url, body_sha256, count(*) AS requests, count(DISTINCT gid) AS gids,
        count(DISTINCT ua_type) AS ua_types
    FROM requests
    GROUP BY ALL
    HAVING gids > 1
), joined_values AS (
    SELECT instance, method, url, body_sha256, rid, lower(header.name) AS name,
        string_agg(coalesce(header.value, ''), ',' ORDER BY pos) AS value
    FROM (SELECT *, unnest(headers) AS header, generate_subscripts(headers, 1) AS pos FROM requests)
    WHERE name NOT IN ('', 'proxy-connection') AND NOT (force_ua AND name = 'user-agent')
    GROUP BY ALL
), varied AS (
    SELECT instance, method, url, body_sha256, name
    FROM joined_values JOIN splits USING (instance, method, url, body_sha256)
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1 OR count(*) < min(requests)
)
SELECT splits.*, coalesce(string_agg(name, ',' ORDER BY name), '') AS varying_headers
FROM splits LEFT JOIN varied USING (instance, method, url, body_sha256)
GROUP BY ALL
