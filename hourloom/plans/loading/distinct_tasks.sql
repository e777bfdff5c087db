SELECT task_id, arg_max_null(task_name, entry_pos) AS task_name,
    count(DISTINCT task_name) AS names, count(*) AS entries
FROM typed_entries
WHERE task_id IS NOT NULL
GROUP BY task_id
