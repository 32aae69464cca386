-- Each control call that names a task once, with its cut task name, if its own or the default run is known.
SELECT * FROM (
    SELECT DISTINCT * REPLACE (
        coalesce(queue_id, (SELECT min(queue_id) FROM run_requests WHERE request_status = 1)) AS queue_id,
        left(process_step, 255) AS process_step)
    FROM control_calls WHERE process_step IS NOT NULL
) SEMI JOIN run_requests USING (queue_id)
