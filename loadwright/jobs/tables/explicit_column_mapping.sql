SELECT entry_key AS row_id, doc_no AS doc_ref, account_id::VARCHAR AS account_code,
       try_cast(territory AS TINYINT) AS region, posted_at::DATE AS posted_on,
       try_cast(round(amount, 2) AS DECIMAL(6, 2)) AS net, left(memo, 20) AS note
FROM ledger_entries
WHERE (length(doc_no) > 12 OR territory NOT BETWEEN -128 AND 127 OR abs(round(amount, 2)) >= 10000) IS NOT TRUE
