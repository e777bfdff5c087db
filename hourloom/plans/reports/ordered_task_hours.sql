SELECT row_number() OVER (ORDER BY user_name, project, task_name) AS report_pos,
    user_name, project, task_name AS task, sum(ms) / 3600000 AS hours
FROM facts
WHERE user_name IS NOT NULL AND project IS NOT NULL AND task_name IS NOT NULL
GROUP BY user_name, project, task_name
