-- The step ids that each run's option lists, in order.
SELECT queue_id, process_id, option_process_id,
       row_number() OVER (PARTITION BY queue_id ORDER BY process_no, list_no, id_no)::INT AS entry_no,
       regexp_extract_all(step_list, '^[^>]* UsageType="([^"]*)"', 1)[1] AS usage_type,
       try_cast(id AS INT) AS step_id
FROM option_processes,
     unnest(regexp_extract_all(body, '(?s)<Steps\b[^>]*/>|<Steps\b.*?</Steps>')) WITH ORDINALITY l(step_list, list_no),
     unnest(regexp_extract_all(step_list, '<StepID> *(-?\d+) *</StepID>', 1)) WITH ORDINALITY i(id, id_no)
WHERE step_id IS NOT NULL
