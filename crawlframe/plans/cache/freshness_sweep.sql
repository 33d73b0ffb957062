-- Each key's answered attempts, folded in order under each age limit.
WITH trials AS (
    SELECT instance, max_age_s, count(*) AS requests, list({
        stored: epoch_us(ts), good: good, size: greatest(response_length, 0),
        hits: 0::BIGINT, saved: 0::BIGINT
    } ORDER BY ts, rid) AS attempts
    FROM ${attempts}, unnest([60, 3600, 86400, 604800]::BIGINT[]) AS limits(max_age_s)
    WHERE status_code IS NOT NULL
    GROUP BY instance, gid, max_age_s
), folded AS (
    SELECT *, list_reduce(attempts, lambda entry, attempt: if(
        entry.good AND attempt.stored - entry.stored <= max_age_s * 1000000,
        struct_update(entry, hits := entry.hits + 1, saved := entry.saved + entry.size),
        struct_update(attempt, hits := entry.hits, saved := entry.saved)
    )) AS result
    FROM trials
)
SELECT instance, max_age_s, sum(requests)::BIGINT AS requests, sum(result.hits)::BIGINT AS hits,
    sum(result.saved)::BIGINT AS bytes_saved
FROM folded
GROUP BY ALL
