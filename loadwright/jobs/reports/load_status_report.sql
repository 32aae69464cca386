SELECT queue_id, process_step, calendar_year, calendar_month, lineage_id, process_id, start_step_id, requested_by,
       process_name, start_date, end_date, status, source_rows, target_rows, description, start_description,
       strftime(start_date, '%d %b %Y') AS start_day, strftime(start_date, '%H:%M:%S') AS start_time,
       strftime(end_date, '%H:%M:%S') AS end_time, start_log_id
FROM run_tasks
