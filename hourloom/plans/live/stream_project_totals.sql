SELECT list_id, count(DISTINCT task_id) AS tasks, count(*) AS entries, sum(ms) / 3600000 AS hours
FROM facts
GROUP BY ALL
