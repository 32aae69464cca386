SELECT source_table, CAST(strftime(moment, '%Y%m') AS int) AS period, count(*) AS row_count,
       count(DISTINCT key) AS key_count, min(key) AS lowest_key, max(key) AS highest_key, run_no
FROM (SELECT 'orders' AS source_table, o_orderdate AS moment, o_orderkey AS key, 5 AS run_no FROM orders
      UNION ALL SELECT 'lineitem', l_shipdate, l_orderkey, 2 FROM lineitem
      UNION ALL SELECT 'events', ts, event_id, 3 FROM events
      UNION ALL SELECT 'ledger_entries', posted_at, entry_key, 4 FROM ledger_entries)
GROUP BY ALL
