SELECT entry_pos, team_id, time_id, task, time_description, time_start, time_end, time_duration,
    assignee.id AS user_id, assignee.username AS user_name
FROM time_entries
