SELECT account_id, count(*) FILTER (is_final) AS entry_count,
       greatest(sum(amount) FILTER (is_final), 0)::DECIMAL(38, 4) AS balance,
       greatest(-sum(amount) FILTER (is_final), 0)::DECIMAL(38, 4) AS overdraft
FROM ledger_entries
WHERE account_id IS NOT NULL
GROUP BY account_id
