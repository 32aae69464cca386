SELECT list_name, field_name,
       CASE WHEN field_name = 'Status' THEN 'State'
            WHEN field_name = 'Cost' THEN 'Price'
            WHEN EXISTS (SELECT 1 FROM field_kinds other
                         WHERE other.is_shown AND other.list_name = own.list_name
                           AND other.display_name = own.display_name AND other.field_name <> own.field_name)
            THEN display_name || ' (' || field_name || ')' ELSE display_name END AS output_name
FROM field_kinds own
WHERE is_shown
