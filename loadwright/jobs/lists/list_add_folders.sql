WITH decided AS (
    SELECT change_id, list_name, list_name || '/' || item_path AS full_path,
           CASE WHEN regexp_matches(item_path, '[^ \t\r\n]') IS NOT TRUE THEN 'invalid_path'
                WHEN row_number() OVER (PARTITION BY list_name, item_path ORDER BY change_id) > 1
                     OR EXISTS (SELECT 1 FROM item_places p WHERE is_folder AND p.list_name = c.list_name
                                                              AND p.item_path = c.list_name || '/' || c.item_path)
                THEN 'folder_exists' ELSE 'added' END AS outcome
    FROM (SELECT DISTINCT change_id, list_name, item_path FROM list_changes WHERE change_kind = 'add_folder') c
)
SELECT change_id, list_name, outcome,
       if(outcome = 'added',
          coalesce(highest, 0) + row_number() OVER (PARTITION BY list_name, outcome ORDER BY change_id),
          NULL) AS item_id,
       item_id || ';#' || full_path AS file_ref
FROM decided LEFT JOIN (SELECT list_name, max(item_id) AS highest FROM list_items GROUP BY ALL) USING (list_name)
