SELECT list_name, item_id, field_name, kind,
       if(kind = 'boolean', reading.field_value IS NOT NULL AND as_integer = 1, NULL) AS bool_value,
       if(kind = 'integer', as_integer, NULL) AS int_value,
       if(kind = 'number', as_numbers[if(culture = 'de-DE', 2, 1)], NULL) AS number_value,
       if(kind = 'time', as_time, NULL) AS time_value,
       CASE kind WHEN 'guid' THEN as_guid WHEN 'text' THEN coalesce(reading.field_value, '') END AS text_value,
       reading.field_value IS NULL OR concat(bool_value, int_value, number_value, time_value, text_value) <> ''
           AS is_valid
FROM list_items
JOIN field_kinds USING (list_name)
LEFT JOIN item_values USING (list_name, item_id, field_name)
LEFT JOIN text_readings reading USING (field_value)
WHERE field_name <> 'ID'
