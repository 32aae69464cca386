SELECT queue_id, process_step, process_name, start_date,
       date_diff('second', date_trunc('second', start_date), date_trunc('second', end_date)) AS duration_seconds
FROM run_tasks
ORDER BY duration_seconds DESC NULLS LAST, queue_id, process_step
