WITH variants AS (
    SELECT *, 'raw' AS variant, '' AS internal, '' AS display FROM field_kinds
    UNION ALL
    SELECT *, 'choices', '_$$LookupChoices', ' Lookup Choices' FROM field_kinds
    WHERE len(given_choices) > 0 AND NOT has_choice_ids
    UNION ALL
    SELECT *, 'values', '_$$LookupValue', ' Lookup Values' FROM field_kinds WHERE field_type LIKE 'Lookup%'
    UNION ALL
    SELECT *, 'ids', '_$$LookupID', ' Lookup IDs' FROM field_kinds WHERE field_type LIKE 'Lookup%' OR has_choice_ids
)
SELECT list_name, field_name, variant, field_name || internal AS column_name, display_name || display AS display_name,
       view_no IS NOT NULL AS in_view, is_read_only IS TRUE OR variant = 'values' AS is_read_only,
       is_hidden IS TRUE AS is_hidden,
       CASE WHEN max_length <> 0 THEN max_length
            WHEN kind = 'boolean' THEN 5
            WHEN field_type = 'ModStat' THEN 10
            WHEN kind = 'time' THEN 20
            WHEN kind IN ('integer', 'number') THEN 25
            WHEN field_type IN ('Guid', 'PageSeparator') THEN 50
            WHEN field_type IN ('User', 'WorkflowEventType', 'WorkflowStatus') THEN 100
            WHEN field_type IN ('Text', 'Choice', 'Lookup', 'Calculated') THEN 255
            WHEN field_type = 'File' THEN 256
            WHEN field_type IN ('ContentTypeId', 'ThreadIndex') THEN 1024
            WHEN field_type IN ('Note', 'MultiChoice', 'MultiColumn', 'GrdChoice') THEN -1
            ELSE 4000 END AS max_length,
       if(len(given_choices) > 0,
          array_to_string(list_transform(given_choices, lambda c: coalesce(string_split(c, ';#')[2], c)), chr(10)),
          NULL) AS choice_names
FROM variants
