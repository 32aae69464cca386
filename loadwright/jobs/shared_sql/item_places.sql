-- The path of each list item, and whether it is a folder.
SELECT list_name, item_id,
       regexp_replace(any_value(field_value) FILTER (field_name = 'FileRef'), '^[^#]*#', '') AS item_path,
       count(*) FILTER (field_name = 'ContentType' AND field_value = 'Folder') > 0 AS is_folder
FROM list_items LEFT JOIN item_values USING (list_name, item_id)
GROUP BY ALL
