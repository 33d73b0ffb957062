-- Each instance's cache misses in pages of 100, newest first.
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY instance ORDER BY rid DESC) + 99) // 100 AS page_no
    FROM (SELECT DISTINCT instance, rid FROM request_log WHERE NOT cache_hit)
)
SELECT instance, page_no, count(*)::INT AS items, max(rid) AS newest_rid, min(rid) AS oldest_rid,
    if(page_no > 1, max(rid), NULL) AS start_after,
    if(page_no < max(page_no) OVER (PARTITION BY instance), min(rid), NULL) AS end_before
FROM numbered
GROUP BY instance, page_no
