SELECT process_id, step_no, process_name, step_id, step_name, type_id, type_name FROM step_elements
