SELECT * FROM (
    SELECT list_name, item_id, field_name, field_value, NULL::BIGINT AS change_id FROM item_values
    UNION ALL
    SELECT list_name, item_id, field_name, field_value, change_id
    FROM change_writes SEMI JOIN list_items USING (list_name, item_id)
    WHERE error_class IS NULL
) ANTI JOIN (SELECT * FROM list_changes WHERE change_kind = 'delete') USING (list_name, item_id)
QUALIFY row_number() OVER (PARTITION BY list_name, item_id, field_name ORDER BY change_id DESC NULLS LAST) = 1
