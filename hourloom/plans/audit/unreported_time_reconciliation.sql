SELECT e.team_id,
    CASE
        WHEN task = '0' THEN 'blocked'
        WHEN e.task_id IS NULL THEN 'no_task'
        WHEN start_ms IS NULL OR ms IS NULL THEN 'bad_number'
        WHEN m.user_id IS NULL THEN 'not_member'
        WHEN user_name IS NULL THEN 'no_name'
        WHEN t.task_id IS NULL THEN 'no_document'
        WHEN list_name IS NULL THEN 'no_project'
        ELSE 'reported'
    END AS outcome,
    count(*) AS entries, coalesce(sum(ms), 0) / 3600000 AS hours
FROM typed_entries e
LEFT JOIN (SELECT DISTINCT team_id, user_id FROM members) m USING (team_id, user_id)
LEFT JOIN current_tasks t USING (task_id)
GROUP BY ALL
