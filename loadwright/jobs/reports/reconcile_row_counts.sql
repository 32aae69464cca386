SELECT queue_id, process_step, source_rows, target_rows, source_rows - target_rows AS missing_rows,
       if(missing_rows = 0, 'Success', 'Failed') AS load_status
FROM run_tasks
