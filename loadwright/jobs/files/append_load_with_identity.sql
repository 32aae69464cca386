SELECT entry_key, doc_no, account_id, posted_at, amount, is_final, currency, memo, file_name FROM ledger_entries
UNION ALL
SELECT (SELECT coalesce(max(entry_key), 0) FROM ledger_entries) + row_number() OVER (ORDER BY file_name, line_no),
       doc_no, account_id, posted_at, amount, is_final, currency, memo, file_name
FROM fitting_records
