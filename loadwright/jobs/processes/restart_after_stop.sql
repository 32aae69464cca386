SELECT entry_key, amount, (coalesce(quarter(posted_at), 4) * 10)::INT AS step_id, if(step_id <= 20, 1, 2) AS run_no,
       list_position([10, 20, 40, 30], step_id) AS step_no
FROM ledger_entries
