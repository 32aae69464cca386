WITH settings AS (
    SELECT coalesce(try_cast(regexp_extract(body, 'LogArchiveRowLimit=" *(-?\d+) *"', 1) AS BIGINT), 1000000)
               AS row_limit,
           coalesce(try_cast(regexp_extract(body, 'LogArchiveYears=" *(-?\d+) *"', 1) AS INT), 10) AS years
    FROM (SELECT arg_min(xml_body, process_id) AS body FROM process_defs WHERE doc_type = 1)
)
SELECT queue_id,
       CASE WHEN (SELECT count(*) FROM run_log) <= (SELECT row_limit FROM settings)
                 OR queue_id IN (SELECT queue_id FROM run_requests WHERE request_status IN (0, 1)) THEN 'log'
            WHEN max(process_date) < TIMESTAMP '2025-01-01' - to_years((SELECT years FROM settings)) THEN 'dropped'
            ELSE 'archive' END AS place,
       count(*) AS event_count, max(process_date) AS last_date
FROM run_log
GROUP BY queue_id
