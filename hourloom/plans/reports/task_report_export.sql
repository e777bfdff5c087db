SELECT user_name,
    row_number() OVER (PARTITION BY user_name ORDER BY project, task_name) - 1 AS row_index,
    project, task_name AS task, sum(ms) / 3600000 AS hours,
    user_name || ' - tarefas Nov 01 - Feb 28.csv' AS file_name
FROM billed_facts
WHERE user_name IS NOT NULL AND project IS NOT NULL AND task_name IS NOT NULL
GROUP BY user_name, project, task_name
