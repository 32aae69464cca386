-- The lowest step of each stage.
SELECT process_id, type_id, process_name, type_name, step_id AS start_step_id FROM defined_steps
QUALIFY row_number() OVER (PARTITION BY process_id, type_id ORDER BY step_id) = 1
