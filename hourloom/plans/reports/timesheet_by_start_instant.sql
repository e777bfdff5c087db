WITH days AS (
    SELECT user_name, DATE '2018-11-01' + unnest(list_append(range(120), NULL))::INT AS day
    FROM (SELECT DISTINCT user_name FROM billed_facts)
)
SELECT user_name, project, start_ms, sum(ms) / 3600000 AS hours
FROM (
    SELECT user_name, project, start_ms, sum(ms) AS ms
    FROM billed_facts WHERE project IS NOT NULL
    GROUP BY user_name, CUBE (project, start_ms)
    UNION ALL
    SELECT user_name, NULL, epoch_ms(timezone('America/Sao_Paulo', day::TIMESTAMP)), 0 FROM days
)
WHERE user_name IS NOT NULL
GROUP BY ALL
