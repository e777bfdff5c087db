WITH weeks AS (
    SELECT user_id,
        date_trunc('week', timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(start_ms))))::DATE AS week_start,
        sum(CASE WHEN is_new THEN 0 ELSE duration_ms END) AS old_ms,
        sum(CASE WHEN is_new THEN duration_ms ELSE 0 END) AS new_ms
    FROM (SELECT *, false AS is_new FROM stored_entries UNION ALL SELECT *, true FROM upserted_entries)
    WHERE task_id IS NOT NULL AND user_id IS NOT NULL AND start_ms IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, week_start, old_ms / 3600000 AS old_hours, new_ms / 3600000 AS new_hours,
    (new_ms - old_ms) / 3600000 AS delta_hours
FROM weeks
WHERE old_ms <> new_ms
