-- Each record of the feed with its unquoted fields as the list f.
SELECT *,
       regexp_full_match(raw_line, '("([^"]|"")*"|[^",][^,]*|)(,("([^"]|"")*"|[^",][^,]*|)){10}') AS well_shaped,
       list_transform(
           regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
       ) AS f
FROM feed_lines
WHERE line_no <> 1 AND raw_line <> ''
