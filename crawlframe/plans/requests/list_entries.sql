-- The non-blank, trimmed lines of the configured lists.
SELECT line_id, list_name, trim(entry, e' \t\n\f\r' || chr(11)) AS value
FROM config_lines
WHERE value <> ''
