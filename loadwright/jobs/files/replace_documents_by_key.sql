WITH changes AS (
    SELECT * FROM fitting_records WHERE doc_no IS NOT NULL
    QUALIFY file_name = first(file_name) OVER (PARTITION BY doc_no ORDER BY arrived_at DESC, file_name DESC)
)
SELECT doc_no, account_id, posted_at, amount, is_final, currency, memo, file_name, NULL::TIMESTAMP AS updated_at
FROM ledger_entries ANTI JOIN changes USING (doc_no)
UNION ALL
SELECT doc_no, account_id, posted_at, amount, is_final, currency, memo, file_name, TIMESTAMP '2025-01-01'
FROM changes
