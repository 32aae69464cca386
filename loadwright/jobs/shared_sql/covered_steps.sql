-- The steps that each run executes.
SELECT step.queue_id, step.step_id, step.process_id, step.type_id,
       row_number() OVER (PARTITION BY queue_id ORDER BY step.step_no)::INT AS run_order
FROM allowed_steps step
JOIN defined_steps opening ON opening.process_id = step.process_id AND opening.step_id = step.start_step_id
WHERE step.type_id = opening.type_id AND step.step_id >= step.start_step_id
