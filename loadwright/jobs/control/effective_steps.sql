SELECT * FROM covered_steps
