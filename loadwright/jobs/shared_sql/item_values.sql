-- The present fields of each list item.
SELECT list_name, item_id, pair.name AS field_name, arg_max(pair.value, pair_no) AS field_value
FROM list_items, unnest(field_values) WITH ORDINALITY AS listed(pair, pair_no)
WHERE pair.name IS NOT NULL AND pair.value IS NOT NULL
GROUP BY ALL
