SELECT request_id, user_name, project, sum(ms) / 3600000 AS hours,
    sum(ms) / nullif(sum(sum(ms)) OVER (PARTITION BY request_id, user_name), 0) AS fraction
FROM requested_facts
GROUP BY request_id, user_name, project
QUALIFY project IS NOT NULL
