WITH RECURSIVE reach (task_id, ancestor) AS (
    SELECT task_id, task_id FROM current_tasks
    UNION
    SELECT reach.task_id, t.parent_id FROM reach JOIN current_tasks t ON t.task_id = reach.ancestor
)
SELECT ancestor AS task_id, count(*) - 1 AS descendants,
    coalesce(sum(ms) FILTER (reach.task_id = ancestor), 0) / 3600000 AS own_hours,
    coalesce(sum(ms), 0) / 3600000 AS total_hours
FROM reach LEFT JOIN (SELECT task_id, sum(ms) AS ms FROM entries GROUP BY ALL) USING (task_id)
WHERE ancestor IN (SELECT task_id FROM current_tasks)
GROUP BY ancestor
