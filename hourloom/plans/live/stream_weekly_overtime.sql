SELECT user_id, week_start, sum(ms) / 3600000 AS hours, min(start_ms) FILTER (so_far > 144000000) AS crossed_ms
FROM (SELECT *, sum(ms) OVER (PARTITION BY user_id, week_start ORDER BY start_ms) AS so_far FROM timed_entries)
GROUP BY user_id, week_start
HAVING sum(ms) > 144000000
