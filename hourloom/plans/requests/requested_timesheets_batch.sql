SELECT request_id, user_name, project, work_date, sum(ms) / 3600000 AS hours
FROM (
    SELECT request_id, user_name, project, work_date, sum(ms) AS ms
    FROM requested_facts WHERE project IS NOT NULL
    GROUP BY request_id, user_name, CUBE (project, work_date)
    UNION ALL
    SELECT request_id, user_name, NULL,
        unnest(list_append(generate_series(first_day, final_day, INTERVAL 1 DAY), NULL))::DATE, 0
    FROM (SELECT DISTINCT request_id, user_name, first_day, final_day FROM requested_facts)
)
GROUP BY ALL
