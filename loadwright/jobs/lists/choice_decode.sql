SELECT list_name, item_id, field_name, generate_subscripts(tokens, 1)::INT AS choice_no, unnest(tokens) AS choice
FROM item_tokens
WHERE len(given_choices) > 0 AND NOT has_choice_ids
