WITH weeks AS (
    SELECT team_id, week_start, count(*) AS entries, count(DISTINCT user_id) AS people,
        count(DISTINCT project) AS projects, sum(ms) AS ms
    FROM facts GROUP BY ALL
)
SELECT w.team_id, w.week_start, w.entries, w.people, w.projects, w.ms / 3600000 AS hours,
    w.ms / 3600000 / nullif(w.people, 0) AS hours_per_person,
    coalesce(p.ms, 0) / 3600000 AS previous_hours,
    (w.ms - p.ms) / nullif(p.ms, 0) AS growth
FROM weeks w LEFT JOIN weeks p ON p.team_id = w.team_id AND p.week_start = w.week_start - 7
