-- The steps of each process: the first element of every valid id.
SELECT * FROM step_elements WHERE step_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY process_id, step_id ORDER BY step_no) = 1
