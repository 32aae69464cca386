SELECT queue_id, process_id, ['Queued', 'Started', 'Finished', 'Stopped', 'Failed'][request_status + 1] AS status_name,
       ['Staging', 'Warehouse', 'ReportMart'][type_id] AS stage_name, 'Process' AS doc_type_name
FROM run_requests JOIN defined_steps USING (process_id)
WHERE step_id = start_step_id AND request_status BETWEEN 0 AND 4 AND type_id BETWEEN 1 AND 3
