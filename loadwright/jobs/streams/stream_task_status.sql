SELECT queue_id, process_step, start_date, end_date, status, source_rows, target_rows, description, event_count
FROM task_ends
