-- What each modify would write, with the error class of its lowest invalid field.
SELECT change_id, list_name, item_id, field_name, field_value,
       arg_min('invalid_' || kind, field_name) FILTER (
           reading.field_value IS NOT NULL AND CASE kind
               WHEN 'text' THEN false
               WHEN 'number' THEN as_numbers[if(culture = 'de-DE', 2, 1)] IS NULL
               WHEN 'time' THEN as_time IS NULL
               WHEN 'guid' THEN as_guid IS NULL
               ELSE as_integer IS NULL END
       ) OVER (PARTITION BY change_id) AS error_class
FROM change_values
JOIN field_kinds USING (list_name, field_name)
LEFT JOIN text_readings reading USING (field_value)
WHERE is_writable
