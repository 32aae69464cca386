-- The feed's records that fit the ledger.
SELECT * FROM feed_records WHERE well_shaped AND list_count(reasons) = 0
