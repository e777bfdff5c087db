SELECT entry_pos, team_id, user_id, user_name, task_id, task_name, project, start_ms, ms AS duration_ms
FROM billed_facts
