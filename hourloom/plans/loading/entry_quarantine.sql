SELECT entry_pos, team_id, time_id,
    CASE
        WHEN task = '0' THEN 'blocked'
        WHEN task IS NULL THEN 'no_task'
        WHEN task_id IS NULL THEN 'bad_task'
        WHEN start_ms IS NULL THEN 'bad_start'
        WHEN ms IS NULL THEN 'bad_duration'
    END AS reason
FROM typed_entries
WHERE reason IS NOT NULL
