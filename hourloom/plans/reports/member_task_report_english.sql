SELECT account_id, f.user_name, project, task_name AS task, sum(ms) / 3600000 AS hours,
    f.user_name || ' - tasks Nov 01 - Feb 28.csv' AS file_name
FROM facts f JOIN members USING (team_id, user_id)
WHERE member_no = 1 AND f.user_name IS NOT NULL AND project IS NOT NULL AND task_name IS NOT NULL
    AND local_start BETWEEN TIMESTAMP '2018-10-31 23:59:59.999' AND TIMESTAMP '2019-02-28 23:59:59'
GROUP BY account_id, f.user_name, project, task_name
