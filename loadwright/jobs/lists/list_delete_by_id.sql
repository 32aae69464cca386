SELECT list_name, item_id, field_value AS title
FROM list_items
ANTI JOIN (SELECT * FROM list_changes WHERE change_kind = 'delete') USING (list_name, item_id)
LEFT JOIN (SELECT * FROM item_values WHERE field_name = 'Title') USING (list_name, item_id)
