SELECT doc_no, coalesce(feed.entries, 0) AS feed_rows, coalesce(target.entries, 0) AS target_rows,
       coalesce(feed.total, 0) AS feed_amount, coalesce(target.total, 0) AS target_amount,
       CASE WHEN target_rows = 0 THEN 'feed_only' WHEN feed_rows = 0 THEN 'target_only'
            WHEN feed_rows = target_rows AND feed_amount = target_amount THEN 'equal'
            ELSE 'different' END AS verdict
FROM (SELECT doc_no, count(*) AS entries, sum(amount) AS total FROM fitting_records GROUP BY ALL) feed
FULL JOIN (SELECT doc_no, count(*) AS entries, sum(amount) AS total FROM ledger_entries GROUP BY ALL) target
    USING (doc_no)
WHERE doc_no IS NOT NULL
