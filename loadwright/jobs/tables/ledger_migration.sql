SELECT territory, sender, count(*) AS entry_count, sum(amount) AS total, 1 AS folder_count
FROM (
    SELECT territory, string_split(file_name, '_')[1] AS sender, amount FROM ledger_entries
    UNION ALL
    SELECT territory, sender, amount FROM fitting_records
)
GROUP BY territory, sender
