WITH weeks AS (
    SELECT team_id, user_id, DATE '2018-10-01' + 7 * unnest(range(22))::INT AS week_start
    FROM (SELECT DISTINCT team_id, user_id FROM members WHERE team_id IS NOT NULL AND user_id IS NOT NULL)
),
booked AS (SELECT DISTINCT team_id, user_id, week_start, week_start AS booked_week FROM typed_entries)
SELECT team_id, user_id, week_start,
    max(booked_week) OVER (PARTITION BY team_id, user_id ORDER BY week_start) AS last_booked_week
FROM weeks LEFT JOIN booked USING (team_id, user_id, week_start)
QUALIFY booked_week IS NULL
