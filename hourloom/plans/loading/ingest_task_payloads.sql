SELECT * EXCLUDE (key_pos, doc_type) FROM run_tasks
