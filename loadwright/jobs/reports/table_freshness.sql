SELECT target_table AS table_name, count(*) FILTER (status_id = 2) AS load_count,
       count(*) FILTER (status_id = 4) AS failure_count,
       max(process_date) FILTER (status_id = 2) AS last_loaded_at,
       last(queue_id ORDER BY process_date, queue_id, log_id) FILTER (status_id = 2) AS last_queue_id,
       last(rows_affected ORDER BY process_date, queue_id, log_id) FILTER (status_id = 2) AS last_rows
FROM (SELECT DISTINCT process_id, process_step, target_table FROM defined_tasks
      WHERE target_type = 'Table' AND target_table IS NOT NULL)
LEFT JOIN (SELECT * FROM run_log JOIN run_requests USING (queue_id)) USING (process_id, process_step)
GROUP BY target_table
