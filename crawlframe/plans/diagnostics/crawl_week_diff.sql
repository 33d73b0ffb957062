-- Each key's newest response of the last week against that of the week before.
WITH dated AS (
    SELECT *, (max(dt) OVER () - dt) // 7 AS weeks_ago FROM ${attempts}
), latest AS (
    SELECT * FROM dated
    WHERE status_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY instance, gid, weeks_ago ORDER BY ts DESC, rid DESC) = 1
)
SELECT instance, gid, CASE
        WHEN earlier.rid IS NULL THEN 'new'
        WHEN later.rid IS NULL THEN 'gone'
        WHEN earlier.good > later.good THEN 'broken'
        WHEN earlier.good < later.good THEN 'fixed'
        WHEN later.good AND coalesce(earlier.response_body, '') <> coalesce(later.response_body, '')
            THEN 'changed'
    END AS difference, earlier.status_code AS old_status, later.status_code AS new_status
FROM (FROM latest WHERE weeks_ago = 1) AS earlier
FULL JOIN (FROM latest WHERE weeks_ago = 0) AS later USING (instance, gid)
WHERE difference IS NOT NULL
