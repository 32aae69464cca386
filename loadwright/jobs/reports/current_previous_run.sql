WITH ranked AS (
    SELECT *, ['Queued', 'Started', 'Finished', 'Stopped', 'Failed'][request_status + 1] AS status_name,
           row_number() OVER (PARTITION BY process_id, start_step_id ORDER BY queue_id DESC) AS age
    FROM run_requests WHERE calendar_year = 2024 AND calendar_month = 11 AND request_status BETWEEN 0 AND 4
)
SELECT process_id, start_step_id, process_name, type_name, coalesce(latest.request_status, 5) AS request_status,
       coalesce(latest.status_name, 'NotRunning') AS status_name, latest.requested_date,
       coalesce(previous.request_status, 6) AS previous_status,
       coalesce(previous.status_name, 'NA') AS previous_status_name, previous.requested_date AS previous_requested_date
FROM entry_steps
LEFT JOIN (SELECT * FROM ranked WHERE age = 1) latest USING (process_id, start_step_id)
LEFT JOIN (SELECT * FROM ranked WHERE age = 2) previous USING (process_id, start_step_id)
