WITH firsts AS (
    SELECT team_id, month_start, epoch_us(fetched_at) // 1000 - start_ms AS delay
    FROM typed_entries
    QUALIFY row_number() OVER (PARTITION BY time_id ORDER BY fetched_at, entry_pos) = 1
)
SELECT team_id, month_start, count(*) AS entries, count(*) FILTER (delay > 604800000) AS late_entries,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
    max(delay) AS max_ms
FROM firsts
WHERE delay IS NOT NULL
GROUP BY team_id, month_start
