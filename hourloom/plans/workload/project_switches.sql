WITH numbered AS (
    SELECT user_id, work_date, project, ms,
        row_number() OVER (PARTITION BY user_id, work_date ORDER BY start_ms, entry_pos)
            - row_number() OVER (PARTITION BY user_id, work_date, project ORDER BY start_ms, entry_pos) AS island
    FROM facts WHERE project IS NOT NULL AND user_id IS NOT NULL
),
stretches AS (SELECT user_id, work_date, project, island, count(*) AS n, sum(ms) AS ms FROM numbered GROUP BY ALL)
SELECT user_id, work_date, sum(n)::BIGINT AS entries, count(DISTINCT project) AS projects,
    count(*) - 1 AS switches, max(ms) / 3600000 AS longest_stretch_hours
FROM stretches
GROUP BY ALL
