SELECT process_id, queue_id AS latest_queue_id, request_status AS latest_status,
       (SELECT max(queue_id) FROM run_requests other
        WHERE other.process_id = run.process_id AND other.request_status = 1) AS latest_started_id
FROM run_requests run
QUALIFY row_number() OVER (PARTITION BY process_id ORDER BY queue_id DESC) = 1
