-- The present fields of each modify.
SELECT change_id, list_name, item_id, pair.name AS field_name, arg_max(pair.value, pair_no) AS field_value
FROM list_changes, unnest(field_values) WITH ORDINALITY AS listed(pair, pair_no)
WHERE change_kind = 'modify' AND pair.name IS NOT NULL AND pair.value IS NOT NULL
GROUP BY ALL
