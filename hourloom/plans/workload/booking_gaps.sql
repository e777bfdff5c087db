WITH booked AS (
    SELECT user_id, work_date, lead(work_date) OVER (PARTITION BY user_id ORDER BY work_date) AS next_date
    FROM (SELECT DISTINCT user_id, work_date FROM timed_entries WHERE isodow(work_date) <= 5)
),
idle AS (
    SELECT user_id, work_date, unnest(range(work_date + 1, next_date, INTERVAL 1 DAY))::DATE AS day FROM booked
)
SELECT user_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS working_days
FROM idle
WHERE isodow(day) <= 5
GROUP BY user_id, work_date
HAVING count(*) >= 3
