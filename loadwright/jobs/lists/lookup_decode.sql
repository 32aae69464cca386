SELECT list_name, item_id, field_name,
       if(len(tokens) < 2, field_value, array_to_string(tokens[1:-1:2], chr(10))) AS lookup_ids,
       if(len(tokens) < 2, field_value, array_to_string(tokens[2:-1:2], chr(10))) AS lookup_values,
       (len(tokens) // 2)::INT AS pair_count
FROM item_tokens
WHERE field_type LIKE 'Lookup%'
