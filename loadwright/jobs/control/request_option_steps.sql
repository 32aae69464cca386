SELECT queue_id, entry_no, option_process_id, usage_type, step_id FROM option_steps
