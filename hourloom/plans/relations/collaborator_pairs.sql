WITH worked AS (
    SELECT team_id, user_id, task_id, count(*) OVER (PARTITION BY team_id, user_id) AS tasks
    FROM (SELECT DISTINCT team_id, user_id, task_id FROM entries)
)
SELECT team_id, a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_tasks,
    count(*) / (a.tasks + b.tasks - count(*)) AS similarity
FROM worked a JOIN worked b USING (team_id, task_id)
WHERE a.user_id < b.user_id
GROUP BY team_id, a.user_id, b.user_id, a.tasks, b.tasks
