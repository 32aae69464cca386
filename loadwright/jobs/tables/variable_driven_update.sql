SELECT entry_key, doc_no, territory,
       if(territory = (SELECT n_nationkey FROM nation WHERE n_name = 'NATION_7'), amount + 10000, amount)
           ::DECIMAL(19, 4) AS amount
FROM ledger_entries
