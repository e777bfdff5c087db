SELECT time_id, entry_pos, team_id, user_id, task_id, start_ms, ms AS duration_ms,
    coalesce(ms < 0, false) AS running, count(*) OVER (PARTITION BY time_id) AS deliveries
FROM typed_entries
QUALIFY entry_pos = max(entry_pos) OVER (PARTITION BY time_id)
