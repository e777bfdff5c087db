WITH cells AS (
    SELECT user_name, month_start, project, false AS is_total, day(work_date) AS day, ms
    FROM facts WHERE user_name IS NOT NULL AND project IS NOT NULL
),
filled AS (
    SELECT * FROM cells
    UNION ALL
    SELECT user_name, month_start, 'Total', true, day, ms FROM cells
    UNION ALL
    SELECT user_name, month_start, 'Total', true, unnest(generate_series(1, day(last_day(month_start)))), 0
    FROM (SELECT DISTINCT user_name, month_start FROM cells)
)
SELECT user_name, month_start, project, is_total,
    sum(ms) FILTER (day = 1) / 3600000 AS d01,
    sum(ms) FILTER (day = 2) / 3600000 AS d02,
    sum(ms) FILTER (day = 3) / 3600000 AS d03,
    sum(ms) FILTER (day = 4) / 3600000 AS d04,
    sum(ms) FILTER (day = 5) / 3600000 AS d05,
    sum(ms) FILTER (day = 6) / 3600000 AS d06,
    sum(ms) FILTER (day = 7) / 3600000 AS d07,
    sum(ms) FILTER (day = 8) / 3600000 AS d08,
    sum(ms) FILTER (day = 9) / 3600000 AS d09,
    sum(ms) FILTER (day = 10) / 3600000 AS d10,
    sum(ms) FILTER (day = 11) / 3600000 AS d11,
    sum(ms) FILTER (day = 12) / 3600000 AS d12,
    sum(ms) FILTER (day = 13) / 3600000 AS d13,
    sum(ms) FILTER (day = 14) / 3600000 AS d14,
    sum(ms) FILTER (day = 15) / 3600000 AS d15,
    sum(ms) FILTER (day = 16) / 3600000 AS d16,
    sum(ms) FILTER (day = 17) / 3600000 AS d17,
    sum(ms) FILTER (day = 18) / 3600000 AS d18,
    sum(ms) FILTER (day = 19) / 3600000 AS d19,
    sum(ms) FILTER (day = 20) / 3600000 AS d20,
    sum(ms) FILTER (day = 21) / 3600000 AS d21,
    sum(ms) FILTER (day = 22) / 3600000 AS d22,
    sum(ms) FILTER (day = 23) / 3600000 AS d23,
    sum(ms) FILTER (day = 24) / 3600000 AS d24,
    sum(ms) FILTER (day = 25) / 3600000 AS d25,
    sum(ms) FILTER (day = 26) / 3600000 AS d26,
    sum(ms) FILTER (day = 27) / 3600000 AS d27,
    sum(ms) FILTER (day = 28) / 3600000 AS d28,
    sum(ms) FILTER (day = 29) / 3600000 AS d29,
    sum(ms) FILTER (day = 30) / 3600000 AS d30,
    sum(ms) FILTER (day = 31) / 3600000 AS d31,
    sum(ms) / 3600000 AS total
FROM filled
GROUP BY ALL
