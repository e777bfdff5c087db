SELECT team_id, project,
    row_number() OVER (PARTITION BY team_id, project ORDER BY sum(ms) DESC, task_id)::INT AS task_rank,
    task_id, arg_max_null(task_name, entry_pos) AS task_name, sum(ms) / 3600000 AS hours,
    sum(ms) / nullif(sum(sum(ms)) OVER (PARTITION BY team_id, project), 0) AS fraction
FROM facts
WHERE project IS NOT NULL
GROUP BY team_id, project, task_id
QUALIFY task_rank <= 5
