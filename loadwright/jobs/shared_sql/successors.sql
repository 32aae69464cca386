-- The process after each run's own in its option.
SELECT queue_id, any_value(process_id) AS process_id, list(option_process_id ORDER BY process_no) AS chain,
       chain[list_position(chain, any_value(process_id)) + 1] AS next_process_id
FROM option_processes GROUP BY queue_id
