SELECT team_id, isodow(local_start)::INT AS day_of_week, hour(local_start)::INT AS hour_of_day,
    count(*) AS entries, sum(ms) / 3600000 AS hours,
    count(*) / sum(count(*)) OVER (PARTITION BY team_id) AS entry_fraction
FROM entries
GROUP BY team_id, day_of_week, hour_of_day
