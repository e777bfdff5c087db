WITH candidates AS (
    SELECT NULL::BIGINT AS run_id, team_id, user_id, user_name, task_id, start_ms, ms FROM typed_entries
    UNION ALL
    SELECT run_id, team_id, user_id, user_name, task_id, start_ms, duration_ms
    FROM run_entries JOIN run_scopes USING (run_id, team_id, user_id)
    WHERE start_ms BETWEEN from_ms AND to_ms
),
new_entries AS (
    SELECT *, date_trunc('week', timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(start_ms))))::DATE AS week_start
    FROM candidates c
    WHERE start_ms IS NOT NULL AND ms IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM run_scopes s
        WHERE s.team_id = c.team_id AND s.user_id = c.user_id AND c.start_ms BETWEEN s.from_ms AND s.to_ms
            AND (c.run_id IS NULL OR s.run_id > c.run_id)
    )
),
new_tasks AS (
    SELECT task_id, list_name AS project FROM current_tasks ANTI JOIN run_tasks USING (task_id)
    UNION ALL
    SELECT task_id, list_name FROM run_tasks
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY run_id DESC, task_key) = 1
),
newest AS (SELECT account_id, max(response_id) AS response_id FROM team_responses GROUP BY ALL),
new_members AS (
    SELECT team_id, user_id FROM members ANTI JOIN newest USING (account_id)
    UNION ALL
    SELECT team_id, user_id FROM response_members SEMI JOIN newest USING (response_id) WHERE team_pos = 0
),
old_reports AS (
    SELECT team_id, week_start, user_name, project, sum(ms) AS ms FROM member_facts
    WHERE user_name IS NOT NULL AND project IS NOT NULL GROUP BY ALL
),
new_reports AS (
    SELECT team_id, week_start, user_name, project, sum(ms) AS ms
    FROM new_entries JOIN new_tasks USING (task_id) SEMI JOIN new_members USING (team_id, user_id)
    WHERE user_name IS NOT NULL AND project IS NOT NULL GROUP BY ALL
),
differences AS ((FROM old_reports EXCEPT FROM new_reports) UNION (FROM new_reports EXCEPT FROM old_reports))
SELECT team_id, week_start, user_name, project, ms / 3600000 AS hours,
    EXISTS (SELECT 1 FROM differences d WHERE d.team_id = r.team_id AND d.week_start = r.week_start) AS reissued
FROM new_reports r
