WITH RECURSIVE links AS (
    SELECT try_cast(regexp_extract(description, 'Queue id: (\d+)$', 1) AS BIGINT) AS child, min(queue_id) AS parent
    FROM run_log SEMI JOIN run_requests USING (queue_id)
    WHERE process_step = 'Auto Queue' AND status_id = 2 AND child > queue_id
      AND child IN (SELECT queue_id FROM run_requests)
    GROUP BY child
), traced(queue_id, parent_queue_id, root_queue_id, depth) AS (
    SELECT queue_id, NULL::BIGINT, queue_id, 0 FROM run_requests WHERE queue_id NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT child, parent, root_queue_id, depth + 1 FROM traced JOIN links ON parent = queue_id
)
SELECT *, count(*) OVER (PARTITION BY root_queue_id) AS chain_runs FROM traced
