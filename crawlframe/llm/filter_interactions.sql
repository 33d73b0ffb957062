WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic,
           concat(if(len(words) < 50, 'A', ''),
                  if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', ''),
                  if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique(filters) = 5
), fates AS (
    SELECT *, coalesce(list_position([contains(failed, f) FOR f IN filters], true), 6) AS goes_at
    FROM judged, orders
), counted AS (
    SELECT part, filters, step::INTEGER AS step,
           count(*) FILTER (goes_at > step) AS kept,
           count(*) FILTER (goes_at = step) AS removed,
           count(*) FILTER (goes_at < step AND contains(failed, filters[step])) AS redundant,
           count(*) FILTER (failed = filters[step]) AS unique_fails,
           count(*) FILTER (goes_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (goes_at = step AND toxic = 1) AS toxic_lost
    FROM fates, range(1, 6) AS steps(step)
    GROUP BY ALL
)
SELECT part, array_to_string(filters, '') AS filter_order, step, kept, removed, redundant,
       unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filters[step]))::BIGINT AS shapley
FROM counted
