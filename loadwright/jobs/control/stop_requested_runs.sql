SELECT run.queue_id, if(min(call_id) IS NULL, request_status, 3) AS request_status, min(call_id) AS stop_call_id
FROM run_requests run
LEFT JOIN control_calls c
    ON call_kind = 'stop' AND request_status IN (0, 1) AND c.process_id = run.process_id
   AND c.calendar_year = run.calendar_year AND c.calendar_month = run.calendar_month
   AND c.start_step_id = run.start_step_id
GROUP BY run.queue_id, request_status
