SELECT run_id, item_pos, time_id, user_id, task_id, start_ms, duration_ms, list_name AS project
FROM run_entries e LEFT JOIN current_tasks USING (task_id)
WHERE e.task_id IS NOT NULL AND start_ms IS NOT NULL AND duration_ms IS NOT NULL
