-- Each non-blank item field split at its marks, with its catalog row.
SELECT *, string_split(regexp_replace(regexp_replace(field_value, '^;#', ''), ';#$', ''), ';#') AS tokens
FROM item_values JOIN field_kinds USING (list_name, field_name)
WHERE regexp_matches(field_value, '[^ \t\r\n]')
