-- The processes that each run's option lists, in order.
SELECT queue_id, process_id, process_no, body,
       try_cast(regexp_extract(body, '^[^>]* ID=" *(-?\d+) *"', 1) AS BIGINT) AS option_process_id
FROM run_requests,
     unnest(regexp_extract_all(process_option, '(?s)<Process\b[^>]*/>|<Process\b.*?</Process>'))
         WITH ORDINALITY AS element(body, process_no)
WHERE regexp_full_match(process_option, '(?s).*</Request>\s*') AND option_process_id IS NOT NULL
