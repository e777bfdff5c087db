WITH delivered AS (
    SELECT *, date_trunc('week', timezone('America/Sao_Paulo', fetched_at))::DATE AS fetch_week FROM typed_entries
),
looked_up AS (
    SELECT *, date_trunc('week', timezone('America/Sao_Paulo', fetched_at))::DATE AS fetch_week FROM flat_docs
),
closes AS (SELECT fetch_week AS close_week FROM delivered UNION SELECT fetch_week FROM looked_up),
known_entries AS (
    SELECT close_week, team_id, task_id, week_start, ms FROM closes JOIN delivered ON fetch_week <= close_week
    QUALIFY row_number() OVER (PARTITION BY close_week, time_id ORDER BY entry_pos DESC) = 1
),
known_tasks AS (
    SELECT close_week, task_id, list_name FROM closes JOIN looked_up ON fetch_week <= close_week
    QUALIFY row_number() OVER (PARTITION BY close_week, task_id ORDER BY doc_pos DESC) = 1
),
balances AS (
    SELECT close_week, team_id, list_name AS project, week_start AS work_week, sum(ms) AS ms
    FROM known_entries LEFT JOIN known_tasks USING (close_week, task_id)
    WHERE task_id IS NOT NULL AND week_start IS NOT NULL AND ms IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT close_week, team_id, project, work_week, ms AS new_ms, 0 AS old_ms FROM balances
    UNION ALL
    SELECT next_week, team_id, project, work_week, 0, ms
    FROM balances JOIN (SELECT *, lead(close_week) OVER (ORDER BY close_week) AS next_week FROM closes) USING (close_week)
    WHERE next_week IS NOT NULL
)
SELECT close_week, team_id, project, work_week,
    sum(new_ms - old_ms) / 3600000 AS posted_hours, sum(new_ms) / 3600000 AS balance_hours
FROM compared GROUP BY ALL HAVING sum(new_ms - old_ms) <> 0
