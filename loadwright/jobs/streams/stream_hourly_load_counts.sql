SELECT process_id, date_trunc('hour', process_date) AS hour_start, count(*) AS event_count,
       count(*) FILTER (status_id = 1) AS started, count(*) FILTER (status_id = 2) AS finished,
       count(*) FILTER (status_id = 4) AS failed,
       coalesce(sum(rows_affected) FILTER (status_id = 2), 0)::BIGINT AS loaded_rows
FROM run_log LEFT JOIN run_requests USING (queue_id)
GROUP BY ALL
