WITH RECURSIVE redirects AS (
    SELECT task_key, arg_max(task_id, doc_pos) AS target FROM task_docs WHERE task_id IS NOT NULL
    GROUP BY task_key HAVING target <> task_key
),
ends (task_id, final_task_id, hops) AS (
    SELECT task_id, task_id, 0::BIGINT
    FROM (SELECT task_id FROM entries UNION SELECT target FROM redirects)
    WHERE task_id NOT IN (SELECT task_key FROM redirects)
    UNION ALL
    SELECT task_key, final_task_id, hops + 1 FROM ends JOIN redirects ON target = ends.task_id
)
SELECT e.task_id, final_task_id, hops, t.list_name AS project, sum(ms) / 3600000 AS hours
FROM entries e
LEFT JOIN ends USING (task_id)
LEFT JOIN current_tasks t ON t.task_id = final_task_id
GROUP BY ALL
