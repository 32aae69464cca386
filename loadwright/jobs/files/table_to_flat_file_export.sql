SELECT entry_key, nullif(doc_no, '') AS doc_no, posted_at, amount, is_final, nullif(memo, '') AS memo
FROM ledger_entries
