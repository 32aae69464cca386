SELECT list_name, item_id, item_path FROM item_places p
WHERE NOT EXISTS (SELECT 1 FROM list_changes c WHERE change_kind = 'remove_file' AND c.list_name = p.list_name
                                                 AND c.list_name || '/' || c.item_path = p.item_path)
