SELECT queue_id, row_number() OVER (ORDER BY start_log_id)::INT AS task_no, process_step, process_name, start_date,
       end_date, status, source_rows, target_rows, description
FROM run_tasks
WHERE queue_id = (SELECT max(queue_id) FROM run_log)
ORDER BY task_no
