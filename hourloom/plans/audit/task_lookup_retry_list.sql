WITH last_lookups AS (
    SELECT task_key, task_id AS merged_into, err, count(*) OVER (PARTITION BY task_key) AS lookups
    FROM task_docs
    QUALIFY doc_pos = max(doc_pos) OVER (PARTITION BY task_key)
)
SELECT task_id, count(*) AS entries, coalesce(l.lookups, 0) AS lookups, merged_into, err AS last_error,
    CASE WHEN task_key IS NULL THEN 'never_asked' WHEN merged_into IS NULL THEN 'failed' ELSE 'merged' END AS reason,
    sum(ms) / 3600000 AS hours
FROM entries ANTI JOIN current_tasks USING (task_id)
LEFT JOIN last_lookups l ON task_key = task_id
GROUP BY ALL
