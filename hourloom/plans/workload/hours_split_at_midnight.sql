WITH pieces AS (
    SELECT user_id, day, CASE WHEN day = work_date THEN ms ELSE 0 END AS booked_ms,
        least(end_ms, epoch_ms(timezone('America/Sao_Paulo', (day + 1)::TIMESTAMP)))
            - greatest(start_ms, epoch_ms(timezone('America/Sao_Paulo', day::TIMESTAMP))) AS split_ms
    FROM (SELECT *, work_date + unnest(range(ms // 86400000 + 3))::INT AS day FROM timed_entries)
)
SELECT user_id, day AS work_date, sum(split_ms) / 3600000 AS split_hours, sum(booked_ms) / 3600000 AS booked_hours
FROM pieces
WHERE split_ms > 0
GROUP BY ALL
