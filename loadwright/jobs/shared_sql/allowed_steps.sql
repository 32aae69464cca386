-- The steps of each run's process that its option lets through.
SELECT run.queue_id, run.start_step_id, step.*
FROM run_requests run
JOIN defined_steps step USING (process_id)
LEFT JOIN (SELECT queue_id, list(step_id) AS ids, last(usage_type ORDER BY entry_no) AS usage
           FROM option_steps WHERE option_process_id = process_id GROUP BY queue_id) USING (queue_id)
WHERE CASE usage WHEN 'EXCLUDE' THEN NOT list_contains(ids, step.step_id)
                 WHEN 'SPECIFIC' THEN list_contains(ids, step.step_id)
                 WHEN 'END' THEN step.step_id <= list_max(ids) ELSE true END
