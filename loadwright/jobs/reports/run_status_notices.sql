SELECT queue_id,
       printf('%s for %d-%02d: %s', process_name, calendar_year, calendar_month,
              ['Finished', 'Stopped', 'Failed'][request_status - 1]) AS subject,
       coalesce((SELECT 'Failures: ' || count(*) || '. The first was in '
                        || arg_min(process_step || ': ' || description, log_id)
                 FROM run_log WHERE status_id = 4 AND run_log.queue_id = run.queue_id),
                'No failures were logged.') AS body,
       (SELECT regexp_extract(settings, 'NotificationAlias="([^"]*)"', 1)
        FROM (SELECT arg_min(xml_body, process_id) AS settings FROM process_defs WHERE doc_type = 1)
        WHERE regexp_matches(settings, 'SendNotification="(?i:1|true)"')) AS recipient
FROM run_requests run JOIN process_defs USING (process_id)
WHERE request_status IN (2, 3, 4) AND recipient <> ''
