-- The flows and statements of each step, with table names in their compared spelling.
SELECT process_id, step_id,
       left(concat(step_name, '_', regexp_extract(task_set, '^[^>]* Name="([^"]*)"', 1), '_',
                   regexp_extract(task, ' Name="([^"]*)"', 1)), 255) AS process_step,
       regexp_extract(task_set, '^[^>]* SourceType="([^"]*)"', 1) AS source_type,
       regexp_extract(task_set, '^[^>]* TargetType="([^"]*)"', 1) AS target_type,
       lower(translate(regexp_extract_all(task, ' SourceName="([^"]*)"', 1)[1], '[]', '')) AS source_table,
       lower(translate(regexp_extract_all(task, ' TargetName="([^"]*)"', 1)[1], '[]', '')) AS target_table
FROM defined_steps,
     unnest(regexp_extract_all(body, '(?s)<(DataFlow|SQLTask)Set\b([^>]*/>|.*?</(DataFlow|SQLTask)Set>)')) s(task_set),
     unnest(regexp_extract_all(task_set, '<(DataFlow|SQLTask)\b[^>]*>')) t(task)
