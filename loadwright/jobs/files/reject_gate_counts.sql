SELECT *, max(status_id) OVER (PARTITION BY sender) AS run_status_id
FROM (
    SELECT line.sender, file_name, count(*) FILTER (line_no <> 1 AND line.raw_line <> '') AS source_rows,
           count(fitting.raw_line) AS loaded_rows, source_rows - loaded_rows AS rejected_rows,
           if(rejected_rows > 0, 4, 2) AS status_id
    FROM feed_lines line LEFT JOIN fitting_records fitting USING (file_name, line_no)
    GROUP BY line.sender, file_name
)
