SELECT e.entry_pos, e.user_id, p.entry_pos AS covered_by, least(e.end_ms, p.end_ms) - e.start_ms AS overlap_ms
FROM timed_entries e
JOIN timed_entries p ON p.user_id = e.user_id AND p.start_ms <= e.start_ms AND e.start_ms < p.end_ms
WHERE p.start_ms < e.start_ms OR p.entry_pos < e.entry_pos
QUALIFY row_number() OVER (PARTITION BY e.entry_pos ORDER BY p.end_ms DESC, p.entry_pos) = 1
