SELECT queue_id, process_step, call_id, 4 AS status_id, 0::BIGINT AS rows_affected, called_at AS process_date,
       replace(regexp_replace(left(coalesce(description, ''), 500), '(?s)^.*? Description:', 'Description:'), '"', '')
           AS description
FROM addressed_calls ANTI JOIN (SELECT * FROM run_log WHERE status_id = 4) USING (queue_id, process_step)
WHERE call_kind = 'error'
QUALIFY row_number() OVER (PARTITION BY queue_id, process_step ORDER BY call_id) = 1
