WITH quartiles AS (
    SELECT user_id,
        list(ms ORDER BY ms)[(count(*) + 3) // 4] AS q1_ms, list(ms ORDER BY ms)[(3 * count(*) + 3) // 4] AS q3_ms
    FROM timed_entries GROUP BY user_id HAVING count(*) >= 20
)
SELECT entry_pos, user_id, ms AS duration_ms, q1_ms, q3_ms
FROM timed_entries JOIN quartiles USING (user_id)
WHERE ms > q3_ms + 3 * (q3_ms - q1_ms)
