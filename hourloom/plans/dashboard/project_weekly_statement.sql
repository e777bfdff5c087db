SELECT team_id, project, week_start, sum(ms) / 3600000 AS hours,
    count(DISTINCT user_id) AS people, count(DISTINCT task_id) AS tasks,
    sum(sum(ms)) OVER (PARTITION BY team_id, project ORDER BY week_start) / 3600000 AS hours_to_date
FROM facts
WHERE project IS NOT NULL
GROUP BY team_id, project, week_start
