SELECT file_name, line_no, if(fitting.raw_line IS NULL, 'rejected', 'loaded') AS outcome,
       doc_no, posted_at, amount, currency, memo
FROM feed_fields LEFT JOIN fitting_records fitting USING (file_name, line_no)
