SELECT user_name, project, sum(ms) / 3600000 AS hours,
    sum(ms) / nullif(sum(sum(ms)) OVER (PARTITION BY user_name), 0) AS fraction
FROM billed_facts
WHERE user_name IS NOT NULL
GROUP BY user_name, project
QUALIFY project IS NOT NULL
