WITH stored AS (SELECT DISTINCT partition_key, row_key FROM entity_payloads WHERE store_table = 'entries'),
offered AS (
    SELECT territory::VARCHAR AS partition_key, doc_no AS row_key, entry_key, nullif(memo, '') AS memo
    FROM ledger_entries WHERE territory IS NOT NULL AND doc_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY territory, doc_no ORDER BY entry_key) = 1
)
SELECT partition_key, row_key, 'inserted' AS origin, entry_key, memo
FROM offered ANTI JOIN stored USING (partition_key, row_key)
UNION ALL
SELECT partition_key, row_key, 'stored', NULL, NULL FROM stored
