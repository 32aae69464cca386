SELECT queue_id, run.process_id, next_process_id,
       coalesce(array_to_string(list_filter(chain, lambda id: id <> run.process_id), ','), '') AS remaining_ids
FROM run_requests run LEFT JOIN successors USING (queue_id)
WHERE process_option IS NOT NULL
