WITH wanted AS (
    SELECT queue_id, next_process_id, calendar_year, if(calendar_month = 0, 1, calendar_month) AS calendar_month,
           (SELECT min(step_id) FROM defined_steps s WHERE s.process_id = next_process_id) AS start_step_id,
           scheduled_date
    FROM run_requests JOIN successors USING (queue_id)
    WHERE request_status = 1 AND next_process_id IS NOT NULL
), decided AS (
    SELECT *, CASE
        WHEN start_step_id IS NULL THEN 'unknown_process'
        WHEN row_number() OVER (PARTITION BY next_process_id, calendar_year, calendar_month ORDER BY queue_id) > 1
             OR EXISTS (SELECT 1 FROM run_requests o
                        WHERE o.request_status IN (0, 1) AND o.process_id = w.next_process_id
                          AND o.start_step_id = w.start_step_id AND o.calendar_year = w.calendar_year
                          AND o.calendar_month = w.calendar_month)
            THEN 'duplicate'
        ELSE 'added' END AS outcome
    FROM wanted w
)
SELECT *, if(outcome = 'added', (SELECT max(queue_id) FROM run_requests)
                                + row_number() OVER (PARTITION BY outcome ORDER BY queue_id), NULL) AS new_queue_id
FROM decided
