SELECT coalesce(n_name, 'UNKNOWN') AS territory_name, strftime(posted_at, '%Y%m')::INT AS period, currency,
       count(*) AS entry_count, sum(amount) AS total_amount
FROM (SELECT territory, posted_at, currency, amount FROM ledger_entries ANTI JOIN fitting_records USING (doc_no)
      UNION ALL
      SELECT territory, posted_at, currency, amount FROM fitting_records)
LEFT JOIN nation ON territory = n_nationkey
GROUP BY ALL
