WITH wanted AS (
    SELECT DISTINCT call_id, process_id, coalesce(calendar_year, year(called_at))::INT AS calendar_year,
           if(calendar_month = 0, 1, coalesce(calendar_month, month(called_at)))::INT AS calendar_month,
           coalesce(start_step_id, lowest) AS start_step_id, coalesce(status_id, 0) AS request_status,
           left(called_by, 25) AS requested_by, coalesce(given_date, called_at) AS scheduled_date
    FROM control_calls
    LEFT JOIN (SELECT process_id, min(step_id) AS lowest FROM defined_steps GROUP BY ALL) USING (process_id)
    WHERE call_kind = 'request'
), decided AS (
    SELECT *, CASE
        WHEN NOT EXISTS (SELECT 1 FROM process_defs d WHERE d.process_id = w.process_id AND doc_type = 0)
            THEN 'unknown_process'
        WHEN start_step_id IS NULL THEN 'no_step'
        WHEN EXISTS (SELECT 1 FROM (SELECT * FROM wanted UNION ALL BY NAME SELECT * FROM run_requests) o
                     WHERE o.request_status IN (0, 1) AND (o.call_id IS NULL OR o.call_id < w.call_id)
                       AND o.process_id = w.process_id AND o.start_step_id = w.start_step_id
                       AND o.calendar_year = w.calendar_year AND o.calendar_month = w.calendar_month)
            THEN 'duplicate'
        ELSE 'added' END AS outcome
    FROM wanted w
)
SELECT call_id, outcome,
       if(outcome = 'added', (SELECT coalesce(max(queue_id), 0) FROM run_requests)
                             + row_number() OVER (PARTITION BY outcome ORDER BY call_id), NULL) AS queue_id,
       * EXCLUDE (call_id, outcome)
FROM decided
