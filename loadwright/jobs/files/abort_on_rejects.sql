SELECT file_name, doc_no, account_id, posted_at, amount, is_final, currency, memo
FROM feed_records
QUALIFY bool_and(well_shaped AND list_count(reasons) = 0) OVER (PARTITION BY file_name)
