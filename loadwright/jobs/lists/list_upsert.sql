WITH accepted AS (
    SELECT DISTINCT change_id, list_name, item_id FROM list_changes
    WHERE change_kind = 'modify'
      AND change_id NOT IN (SELECT change_id FROM change_writes WHERE error_class IS NOT NULL)
), addressed AS (
    SELECT * FROM accepted SEMI JOIN list_items USING (list_name, item_id)
    UNION ALL
    SELECT change_id, list_name, coalesce(highest, 0) + row_number() OVER (PARTITION BY list_name ORDER BY change_id)
    FROM accepted LEFT JOIN (SELECT list_name, max(item_id) AS highest FROM list_items GROUP BY ALL) USING (list_name)
    WHERE item_id IS NULL
), merged AS (
    SELECT * FROM (
        SELECT list_name, item_id, field_name, field_value, NULL AS change_id FROM item_values
        UNION ALL
        SELECT addressed.list_name, addressed.item_id, field_name, field_value, change_id
        FROM addressed JOIN change_writes USING (change_id)
    ) QUALIFY row_number() OVER (PARTITION BY list_name, item_id, field_name ORDER BY change_id DESC NULLS LAST) = 1
)
SELECT list_name, item_id, field_name, field_value
FROM (SELECT list_name, item_id FROM list_items UNION SELECT list_name, item_id FROM addressed)
LEFT JOIN merged USING (list_name, item_id)
