-- What every non-blank text of the items and changes means as each kind.
SELECT field_value,
       if(regexp_full_match(bare, '-?\d+'), try_cast(bare AS BIGINT), NULL) AS as_integer,
       list_transform(
           [replace(bare, ',', ''), replace(replace(bare, '.', ''), ',', '.')],
           lambda n: if(regexp_full_match(n, ' *-?\d+(\.\d+)?([eE][-+]?\d+)? *') AND isfinite(try_cast(n AS DOUBLE)),
                        n::DOUBLE, NULL)
       ) AS as_numbers,
       if(regexp_full_match(bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?'),
          try_cast(rtrim(bare, 'Z') AS TIMESTAMP), NULL) AS as_time,
       nullif(regexp_extract(regexp_replace(lower(bare), '^\{(.*)\}$', '\1'),
                             '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'), '') AS as_guid
FROM (SELECT field_value, trim(field_value, ' ') AS bare
      FROM (SELECT field_value FROM item_values UNION SELECT field_value FROM change_values))
WHERE regexp_matches(field_value, '[^ \t\r\n]')
