WITH not_draft AS (SELECT entry_key, doc_no, amount, is_final FROM ledger_entries WHERE is_final IS NOT FALSE)
SELECT * FROM not_draft entry
WHERE NOT EXISTS (SELECT 1 FROM not_draft other WHERE other.doc_no = entry.doc_no AND other.amount IS NULL)
