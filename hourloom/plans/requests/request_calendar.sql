SELECT request_id, d.day AS work_date, d.first_ms AS midnight_ms, next_day.first_ms - d.first_ms AS day_length_ms
FROM valid_requests q
JOIN zone_days d ON d.zone = q.zone AND d.day BETWEEN q.first_day AND q.final_day
JOIN zone_days next_day ON next_day.zone = d.zone AND next_day.day = d.day + 1
