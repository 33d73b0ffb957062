-- The first miss of each key and every forced one.
SELECT rid, instance, gid, method, url, verdict AS reason,
    if(rid = first_rid, count(*) FILTER (NOT planned) OVER (PARTITION BY first_rid), 0) AS folded
FROM ${restart_misses}
QUALIFY planned
