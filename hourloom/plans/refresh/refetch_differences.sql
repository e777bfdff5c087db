WITH earlier AS (
    SELECT run_id, e.* FROM stored_entries e JOIN run_scopes USING (team_id, user_id)
    WHERE start_ms BETWEEN from_ms AND to_ms
),
later AS (
    SELECT * FROM run_entries WHERE time_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, time_id ORDER BY item_pos DESC) = 1
)
SELECT run_id, time_id,
    CASE WHEN a.time_id IS NULL THEN 'added' WHEN b.time_id IS NULL THEN 'removed' ELSE 'edited' END AS change_kind,
    a.duration_ms AS old_duration_ms, b.duration_ms AS new_duration_ms
FROM earlier a FULL JOIN later b USING (run_id, time_id)
WHERE a.time_id IS NULL OR b.time_id IS NULL
    OR a.task_id IS DISTINCT FROM b.task_id OR a.start_ms IS DISTINCT FROM b.start_ms
    OR a.duration_ms IS DISTINCT FROM b.duration_ms OR a.description IS DISTINCT FROM b.description
