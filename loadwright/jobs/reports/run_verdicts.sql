SELECT queue_id, count(*) AS event_count, max(status_id) AS highest_status,
       if(highest_status = 4, 'Failed', 'Passed') AS verdict
FROM run_log
GROUP BY queue_id
