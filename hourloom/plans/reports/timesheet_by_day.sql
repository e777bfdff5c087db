SELECT user_name, project, work_date, sum(ms) / 3600000 AS hours
FROM (
    SELECT user_name, project, work_date, sum(ms) AS ms
    FROM billed_facts WHERE project IS NOT NULL
    GROUP BY user_name, CUBE (project, work_date)
    UNION ALL
    SELECT user_name, NULL, DATE '2018-11-01' + unnest(list_append(range(120), NULL))::INT, 0
    FROM (SELECT DISTINCT user_name FROM billed_facts)
)
WHERE user_name IS NOT NULL
GROUP BY ALL
