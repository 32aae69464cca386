SELECT entry_key, doc_no, posted_at, amount,
       CASE WHEN posted_at < '2024-01-01' THEN 1 WHEN posted_at < '2024-07-01' THEN 2 ELSE 3 END AS run_no
FROM ledger_entries
WHERE posted_at < '2025-01-01'
