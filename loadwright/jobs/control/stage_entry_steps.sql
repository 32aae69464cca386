SELECT * FROM entry_steps
