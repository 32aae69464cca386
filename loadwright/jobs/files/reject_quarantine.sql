SELECT file_name, raw_line, if(well_shaped, list_any_value(reasons), 'shape') AS reason,
       if(well_shaped,
          ['doc_no', 'account_id', 'territory', 'posted_at', 'amount', 'rate', 'is_final', 'currency', 'memo',
           'row_guid', 'seal'][list_position(reasons, reason)], NULL) AS error_column,
       if(well_shaped, list_count(reasons), 1)::INT AS error_count
FROM feed_records
WHERE NOT well_shaped OR list_count(reasons) > 0
