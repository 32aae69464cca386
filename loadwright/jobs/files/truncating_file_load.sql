SELECT file_name, left(doc_no, 16) AS doc_no, amount, left(currency, 3) AS currency, left(memo, 40) AS memo,
       left(seal_hex, 16) AS seal_hex, list_count(reasons) > 0 AS was_cut
FROM feed_records
WHERE well_shaped AND NOT list_contains(reasons, 'conversion')
