SELECT call_id, (SELECT coalesce(max(log_id), 0) FROM run_log) + row_number() OVER (ORDER BY call_id) AS log_id,
       queue_id, process_step, coalesce(given_date, called_at) AS process_date, coalesce(status_id, 1) AS status_id,
       coalesce(rows_affected, 0) AS rows_affected,
       coalesce(left(description, 500), process_step || CASE coalesce(status_id, 1)
           WHEN 1 THEN ' Started. ' WHEN 2 THEN ' Finished. ' WHEN 3 THEN ' Stopped. '
           ELSE ' Failed. Estimated Rows(' || coalesce(rows_affected, 0) || ')' END) AS description
FROM addressed_calls
WHERE call_kind = 'log'
