SELECT queue_id, process_id, count(DISTINCT process_step)::INT AS planned_tasks,
       count(DISTINCT process_step) FILTER (status_id = 2)::INT AS done_tasks,
       min(step_id) FILTER (status_id IS DISTINCT FROM 2) AS restart_step_id
FROM covered_steps
JOIN defined_tasks USING (process_id, step_id)
LEFT JOIN task_ends USING (queue_id, process_step)
WHERE queue_id IN (SELECT queue_id FROM run_requests WHERE request_status IN (3, 4))
GROUP BY queue_id, process_id
