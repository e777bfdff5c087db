SELECT run_id, user_name, t.list_name AS project, e.task_name AS task,
    count(*) AS entries, sum(duration_ms) / 3600000 AS hours
FROM run_entries e
LEFT JOIN (
    SELECT * FROM run_tasks QUALIFY row_number() OVER (PARTITION BY run_id, task_id ORDER BY task_key) = 1
) t USING (run_id, task_id)
WHERE e.task_id IS NOT NULL AND start_ms IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY ALL
