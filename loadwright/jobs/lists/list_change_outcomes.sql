WITH judged AS (
    SELECT change_id, list_name, change_kind,
           CASE WHEN item_id IS NOT NULL AND (
                    NOT EXISTS (SELECT 1 FROM list_items i WHERE i.list_name = c.list_name AND i.item_id = c.item_id)
                    OR EXISTS (SELECT 1 FROM list_changes d
                               WHERE d.change_kind = 'delete' AND d.list_name = c.list_name
                                 AND d.item_id = c.item_id AND d.change_id < c.change_id))
                THEN 'item_missing'
                ELSE (SELECT min(w.error_class) FROM change_writes w WHERE w.change_id = c.change_id)
           END AS error_class
    FROM (SELECT DISTINCT change_id, list_name, change_kind, item_id FROM list_changes) c
    WHERE change_kind = 'modify' OR (change_kind = 'delete' AND item_id IS NOT NULL)
)
SELECT change_id, list_name, change_kind, if(error_class IS NULL, 'Success', 'Failure') AS outcome, error_class,
       count(*) FILTER (error_class IS NULL) OVER (PARTITION BY list_name) AS list_affected
FROM judged
