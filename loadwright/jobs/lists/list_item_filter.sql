SELECT item_id, coalesce(any_value(field_value) FILTER (field_name = 'Title'), '') AS title,
       any_value(field_value) FILTER (field_name = 'Status') AS status,
       any_value(as_numbers[1]) FILTER (field_name = 'Cost') AS cost,
       any_value(as_time) FILTER (field_name = 'Due') AS due
FROM item_values JOIN text_readings USING (field_value)
WHERE list_name = 'Assets'
GROUP BY item_id
HAVING status IN ('Open', 'On hold') AND cost >= 500 AND (due < '2024-10-01' OR NOT bool_or(field_name = 'Due'))
