WITH days AS (
    SELECT user_id, DATE '2018-10-01' + unnest(range(154))::INT AS work_date
    FROM (SELECT DISTINCT user_id FROM entries WHERE user_id IS NOT NULL)
),
daily AS (SELECT user_id, work_date, sum(ms) AS ms FROM entries GROUP BY ALL)
SELECT d.user_id, d.work_date,
    coalesce(sum(ms) FILTER (e.work_date = d.work_date), 0) / 3600000 AS hours,
    coalesce(sum(ms) FILTER (e.work_date > d.work_date - 7), 0) / 3600000 AS hours_7d,
    coalesce(sum(ms), 0) / 3600000 AS hours_28d
FROM days d
LEFT JOIN daily e ON e.user_id = d.user_id AND e.work_date BETWEEN d.work_date - 27 AND d.work_date
GROUP BY d.user_id, d.work_date
