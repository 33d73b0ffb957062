-- Every well-formed Set-Cookie value that a request with sticky cookies received.
WITH received AS (
    SELECT instance, session_id, host, ts, rid, unnest(response_headers) AS header,
        generate_subscripts(response_headers, 1) AS pos
    FROM (SELECT DISTINCT * FROM queued_requests WHERE sticky_cookies AND session_id <> '')
    JOIN ${first_responses} USING (rid)
), split AS (
    SELECT *, [
        if(contains(piece, '='), {
            name: trim(split_part(piece, '=', 1), ' '),
            value: trim(substr(piece, instr(piece, '=') + 1), ' ')
        }, NULL) FOR piece IN string_split(header.value, ';')
    ] AS pieces
    FROM received
    WHERE lower(header.name) = 'set-cookie'
)
SELECT instance, session_id, host, ts, rid, pos, pieces[1].name AS name, pieces[1].value AS value,
    len([
        piece FOR piece IN pieces[2:] IF lower(piece.name) = 'max-age'
            AND try_cast(regexp_extract(piece.value, '^[+-]?\d+$') AS DOUBLE) <= 0
    ]) > 0 AS deletes
FROM split
WHERE pieces[1].name <> ''
