-- The catalog with each field's kind, and whether it can be written and is a view column.
SELECT *,
       CASE WHEN field_type IN ('Boolean', 'AllDayEvent', 'Attachments', 'CrossProjectLink', 'Recurrence')
                THEN 'boolean'
            WHEN field_type IN ('Counter', 'Integer') THEN 'integer'
            WHEN field_type IN ('Number', 'Currency') THEN 'number'
            WHEN field_type = 'DateTime' THEN 'time'
            WHEN field_type = 'Guid' THEN 'guid' ELSE 'text' END AS kind,
       is_hidden IS NOT TRUE AND is_read_only IS NOT TRUE AS is_writable,
       field_name = 'ID' OR (view_no IS NOT NULL AND is_hidden IS NOT TRUE) AS is_shown,
       list_filter(coalesce(choices, []), lambda choice: choice IS NOT NULL) AS given_choices,
       len(list_filter(given_choices, lambda choice: strpos(choice, ';#') > 1)) > 0 AS has_choice_ids
FROM list_fields
