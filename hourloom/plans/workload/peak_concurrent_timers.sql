WITH counted AS (
    SELECT s.team_id, s.work_date, s.start_ms, count(*) AS running
    FROM (SELECT DISTINCT team_id, work_date, start_ms FROM timed_entries) s
    JOIN timed_entries e ON e.team_id = s.team_id AND e.start_ms <= s.start_ms AND s.start_ms < e.end_ms
    GROUP BY ALL
)
SELECT team_id, work_date, running AS peak_timers, start_ms AS peak_ms
FROM counted
QUALIFY row_number() OVER (PARTITION BY team_id, work_date ORDER BY running DESC, start_ms) = 1
