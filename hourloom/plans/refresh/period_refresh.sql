WITH candidates AS (
    SELECT NULL::BIGINT AS run_id, entry_pos AS source_pos, team_id, time_id, user_id, start_ms, ms AS duration_ms
    FROM typed_entries
    UNION ALL
    SELECT run_id, item_pos, team_id, time_id, user_id, start_ms, duration_ms
    FROM run_entries JOIN run_scopes USING (run_id, team_id, user_id)
    WHERE start_ms BETWEEN from_ms AND to_ms
)
SELECT * FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM run_scopes s
    WHERE s.team_id = c.team_id AND s.user_id = c.user_id AND c.start_ms BETWEEN s.from_ms AND s.to_ms
        AND (c.run_id IS NULL OR s.run_id > c.run_id)
)
