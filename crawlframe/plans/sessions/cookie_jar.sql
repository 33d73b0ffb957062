-- The last write of each cookie, unless it deletes.
SELECT instance, session_id, host, name AS cookie_name, value AS cookie_value, rid AS set_by_rid
FROM ${cookie_writes}
QUALIFY NOT deletes AND row_number() OVER (
    PARTITION BY instance, session_id, host, name ORDER BY ts DESC, rid DESC, pos DESC) = 1
