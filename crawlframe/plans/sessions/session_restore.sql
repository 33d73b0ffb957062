-- Each session's newest well-formed snapshot.
WITH latest AS (
    SELECT * FROM ${attempts}
    WHERE session_id <> '' AND json_type(snapshot) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY instance, session_id ORDER BY ts DESC, rid DESC) = 1
), lines AS (
    SELECT rid,
        jar.key || ' ' || (cookie.value ->> 'Name') || '=' || (cookie.value ->> 'Value') AS line
    FROM latest, json_each(snapshot, '$.Cookies') AS jar, json_each(jar.value) AS cookie
)
SELECT instance, session_id, rid AS last_rid, nullif(snapshot ->> 'UserAgent', '') AS user_agent,
    proxy_host, try_cast(snapshot ->> 'CreatedAt' AS TIMESTAMPTZ) AS created_at,
    coalesce(string_agg(line, chr(10) ORDER BY line), '') AS cookies
FROM latest LEFT JOIN lines USING (rid)
GROUP BY ALL
