WITH kept AS (
    SELECT task_id, task_name, space_id, folder_id, list_id, list_name FROM current_tasks
),
newest AS (
    SELECT task_id, task_name, space_id, folder_id, list_id, list_name
    FROM run_tasks WHERE task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY run_id DESC, task_key) = 1
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM kept)
SELECT *, CASE WHEN task_id IN (SELECT task_id FROM kept) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN changed USING (task_id)
