SELECT list_name, item_id, 'ID' AS field_name, item_id::VARCHAR AS field_value FROM list_items
UNION ALL
SELECT list_name, item_id, field_name, field_value
FROM item_values LEFT JOIN field_kinds USING (list_name, field_name)
WHERE field_name <> 'ID' AND (is_writable OR field_name = 'FsObjType')
