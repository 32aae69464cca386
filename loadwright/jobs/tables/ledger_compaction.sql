SELECT year(posted_at) * 100 + month(posted_at) AS period, count(*) AS entry_count, sum(amount) AS total,
       1 AS folder_count
FROM (SELECT posted_at, amount FROM ledger_entries UNION ALL SELECT posted_at, amount FROM fitting_records)
GROUP BY period
