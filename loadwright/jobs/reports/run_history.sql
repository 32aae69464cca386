SELECT queue_id,
       row_number() OVER (PARTITION BY process_id, start_step_id, calendar_year ORDER BY queue_id DESC)::INT
           AS serial_no,
       process_id, process_name, type_name, start_step_id, request_status,
       ['Queued', 'Started', 'Finished', 'Stopped', 'Failed'][request_status + 1] AS status_name,
       calendar_year, calendar_month, requested_date
FROM run_requests JOIN entry_steps USING (process_id, start_step_id)
WHERE calendar_month = 11 AND request_status BETWEEN 0 AND 4
ORDER BY process_id, type_name, calendar_year, serial_no
