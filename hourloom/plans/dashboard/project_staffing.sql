WITH stints AS (
    SELECT team_id, project, user_id, month_start, sum(ms) AS ms,
        list(month_start) OVER (PARTITION BY team_id, project, user_id) AS months
    FROM facts WHERE project IS NOT NULL AND user_id IS NOT NULL
    GROUP BY team_id, project, user_id, month_start
)
SELECT team_id, project, month_start, count(*) AS people,
    count(*) FILTER (month_start = list_min(months)) AS newcomers,
    count(*) FILTER (list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE)) AS stayed,
    first(user_id ORDER BY ms DESC, user_id) AS lead_user_id,
    max(ms) / nullif(sum(ms), 0) AS lead_fraction
FROM stints
GROUP BY team_id, project, month_start
