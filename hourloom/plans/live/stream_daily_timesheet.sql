SELECT user_name, project, work_date, count(*) AS entries, sum(ms) / 3600000 AS hours
FROM facts
WHERE user_name IS NOT NULL AND project IS NOT NULL
GROUP BY ALL
