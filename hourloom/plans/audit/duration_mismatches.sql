SELECT entry_pos, time_id, user_id,
    CASE
        WHEN ms < 0 THEN 'running'
        WHEN end_ms IS NULL THEN 'no_end'
        WHEN end_ms < start_ms THEN 'ends_before_start'
        WHEN ms > end_ms - start_ms THEN 'over_span'
        WHEN ms < end_ms - start_ms THEN 'under_span'
    END AS finding,
    ms AS duration_ms, end_ms - start_ms AS span_ms
FROM entries
WHERE finding IS NOT NULL
