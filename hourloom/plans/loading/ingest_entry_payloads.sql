SELECT * FROM run_entries
