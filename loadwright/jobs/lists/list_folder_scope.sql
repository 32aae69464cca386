SELECT is_recursive, include_folders, list_name, item_id, item_path
FROM (SELECT *, unnest([false, false, true, true]) AS is_recursive,
             unnest([false, true, false, true]) AS include_folders
      FROM item_places)
WHERE (is_recursive OR item_path IS NULL OR len(string_split(item_path, '/')) <= 2)
  AND (include_folders OR NOT is_folder)
