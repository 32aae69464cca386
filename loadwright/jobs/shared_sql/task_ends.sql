-- Each task of the log joined to its first and its last event.
SELECT task.*, first_event.process_date AS start_date, first_event.rows_affected AS source_rows,
       first_event.description AS start_description, last_event.status_id, last_event.description,
       last_event.rows_affected AS target_rows, if(event_count > 1, last_event.process_date, NULL) AS end_date,
       CASE last_event.status_id WHEN 1 THEN 'Started' WHEN 2 THEN 'Finished' WHEN 3 THEN 'Stopped'
            ELSE 'Failed' END AS status
FROM (SELECT queue_id, process_step, min(log_id) AS start_log_id, max(log_id) AS last_log_id,
             count(*) AS event_count
      FROM run_log GROUP BY ALL) task
JOIN run_log first_event ON first_event.queue_id = task.queue_id AND first_event.log_id = start_log_id
JOIN run_log last_event ON last_event.queue_id = task.queue_id AND last_event.log_id = last_log_id
