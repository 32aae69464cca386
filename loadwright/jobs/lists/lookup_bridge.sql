SELECT list_name, item_id, field_name, ((token_no + 1) // 2)::INT AS pair_no,
       if(regexp_full_match(token, ' *-?\d+ *'), try_cast(token AS BIGINT), NULL) AS lookup_id,
       tokens[token_no + 1] AS lookup_value
FROM item_tokens, unnest(tokens) WITH ORDINALITY AS listed(token, token_no)
WHERE field_type LIKE 'Lookup%' AND len(tokens) >= 2 AND token_no % 2 = 1
