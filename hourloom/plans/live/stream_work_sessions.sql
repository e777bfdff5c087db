WITH marked AS (
    SELECT *, coalesce(start_ms > 1800000 + max(end_ms) OVER (
        PARTITION BY user_id ORDER BY start_ms, entry_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM timed_entries
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY start_ms, entry_pos) AS session_no
    FROM marked
)
SELECT user_id, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS entries, sum(ms)::BIGINT AS booked_ms
FROM numbered
GROUP BY user_id, session_no
