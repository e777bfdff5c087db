WITH files AS (
    SELECT DISTINCT account_id, request_id, user_name, first_day, final_day,
        unnest(['timesheet', CASE WHEN lang = 'en' THEN 'tasks' ELSE 'tarefas' END]) AS kind
    FROM requested_members WHERE user_name IS NOT NULL
),
named AS (
    SELECT *,
        user_name || ' - ' || kind || strftime(first_day, ' %b %d - ') || strftime(final_day, '%b %d.csv') AS file_name
    FROM files
)
SELECT request_id, user_name, kind, file_name,
    request_id < max(request_id) OVER (PARTITION BY account_id, file_name) AS overwritten
FROM named
