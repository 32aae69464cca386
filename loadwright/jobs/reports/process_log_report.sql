SELECT queue_id, process_step, process_name, requested_by, start_date, end_date, status, source_rows, target_rows,
       description
FROM run_tasks
WHERE calendar_year = 2024 AND calendar_month = 11 AND process_id = 1010 AND start_step_id = 10
