-- The tasks of known runs of known processes.
SELECT * FROM task_ends JOIN run_requests USING (queue_id) JOIN process_defs USING (process_id)
