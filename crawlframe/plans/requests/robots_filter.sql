-- Every queued request with the longest robots.txt rule for any agent that matches it.
WITH files AS (
    SELECT url, status_code, regexp_split_to_array(body, '[\r\n]') AS lines
    FROM crawled_pages
    WHERE url LIKE '%/robots.txt'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
), lines AS (
    SELECT url, generate_subscripts(lines, 1) AS pos, split_part(unnest(lines), '#', 1) AS line
    FROM files
    WHERE status_code = 200
), fields AS (
    SELECT url, pos, lower(trim(split_part(line, ':', 1), e' \t')) AS field,
        trim(substr(line, instr(line, ':') + 1), e' \t') AS value,
        field = 'user-agent' AND lag(field, 1, '') OVER (PARTITION BY url ORDER BY pos) <> field
            AS opens
    FROM lines
    WHERE field IN ('user-agent', 'allow', 'disallow')
), grouped AS (
    SELECT *, count_if(opens) OVER (PARTITION BY url ORDER BY pos) AS group_no FROM fields
), rules AS (
    SELECT url AS file_url, field, value,
        '^' || regexp_replace(replace(regexp_escape(value), '\*', '.*'), '\\\$$', '$') AS regex
    FROM grouped
    QUALIFY bool_or(field = 'user-agent' AND value = '*') OVER (PARTITION BY url, group_no)
        AND field <> 'user-agent' AND value <> ''
), requests AS (
    SELECT DISTINCT rid, regexp_extract(url, '^(\w+://)(?:[^/?#]*@)?([^/?#]*)/?([^#]*)',
        ['scheme', 'site', 'target']) AS part
    FROM queued_requests
)
SELECT rid, field IS DISTINCT FROM 'disallow' AS allowed, value AS pattern
FROM requests
LEFT JOIN rules
    ON file_url = part.scheme || part.site || '/robots.txt'
    AND regexp_matches('/' || part.target, regex)
QUALIFY row_number() OVER (PARTITION BY rid ORDER BY length(value) DESC, field, value) = 1
