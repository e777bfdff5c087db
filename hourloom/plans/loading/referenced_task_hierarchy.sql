SELECT task_id, space_id, folder_id, list_id, list_name
FROM current_tasks SEMI JOIN typed_entries USING (task_id)
