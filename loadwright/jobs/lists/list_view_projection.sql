SELECT list_name, item_id, 1 AS column_no, 'ID' AS field_name, item_id::VARCHAR AS field_value FROM list_items
UNION ALL
SELECT list_name, item_id, (1 + row_number() OVER (PARTITION BY list_name, item_id ORDER BY view_no, field_name))::INT,
       field_name, if(regexp_matches(field_value, '[^ \t\r\n]'), field_value, NULL)
FROM list_items JOIN field_kinds USING (list_name) LEFT JOIN item_values USING (list_name, item_id, field_name)
WHERE is_shown AND field_name <> 'ID'
