SELECT request_id, from_ms AS start_ms, to_ms AS eod_ms, next_day.first_ms - 1 AS last_ms,
    strftime(final_day, '%Y-%m-%d') AS end_date,
    strftime(first_day, '%b %d') AS start_label, strftime(final_day, '%b %d') AS end_label
FROM valid_requests q
JOIN zone_days next_day ON next_day.zone = q.zone AND next_day.day = q.final_day + 1
