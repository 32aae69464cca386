-- Each Step element of the process definitions.
SELECT process_id, process_name, step_no::INT AS step_no, body,
       try_cast(regexp_extract(body, '^[^>]* ID=" *(-?\d+) *"', 1) AS INT) AS step_id,
       replace(replace(replace(replace(replace(regexp_extract_all(body, '^[^>]* Name="([^"]*)"', 1)[1],
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS step_name,
       coalesce(try_cast(regexp_extract(body, '^[^>]* TypeID=" *(-?\d+) *"', 1) AS INT), 1) AS type_id,
       coalesce(regexp_extract_all(body, '^[^>]* TypeName="([^"]*)"', 1)[1], 'Staging') AS type_name
FROM process_defs,
     unnest(regexp_extract_all(regexp_replace(xml_body, '(?s)<!--.*?-->', '', 'g'),
                               '(?s)<Step\b[^>]*/>|<Step\b.*?</Step>')) WITH ORDINALITY AS element(body, step_no)
WHERE doc_type = 0 AND regexp_full_match(xml_body, '(?s).*</Definition>\s*')
