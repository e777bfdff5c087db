WITH week AS (
    SELECT user_name, project, isodow(work_date) AS day, ms
    FROM member_facts
    WHERE user_name IS NOT NULL AND local_start BETWEEN TIMESTAMP '2018-10-29' AND TIMESTAMP '2018-11-04 23:59:59'
),
filled AS (
    SELECT user_name, project, false AS is_total, day, ms FROM week WHERE project IS NOT NULL
    UNION ALL
    SELECT user_name, 'Total', true, day, ms FROM week WHERE project IS NOT NULL
    UNION ALL
    SELECT user_name, 'Total', true, unnest(generate_series(1, 7)), 0 FROM (SELECT DISTINCT user_name FROM week)
)
SELECT user_name, project, is_total,
    sum(ms) FILTER (day = 1) / 3600000 AS mon,
    sum(ms) FILTER (day = 2) / 3600000 AS tue,
    sum(ms) FILTER (day = 3) / 3600000 AS wed,
    sum(ms) FILTER (day = 4) / 3600000 AS thu,
    sum(ms) FILTER (day = 5) / 3600000 AS fri,
    sum(ms) FILTER (day = 6) / 3600000 AS sat,
    sum(ms) FILTER (day = 7) / 3600000 AS sun,
    sum(ms) / 3600000 AS total
FROM filled
GROUP BY ALL
