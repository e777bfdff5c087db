SELECT time_id, count(*) AS deliveries,
    count(DISTINCT [task, time_description, time_start, time_end, time_duration]) AS versions,
    min(entry_pos) AS first_pos, max(entry_pos) AS last_pos,
    coalesce(sum(ms) FILTER (entry_pos < final_pos), 0) / 3600000 AS excess_hours
FROM (SELECT *, max(entry_pos) OVER (PARTITION BY time_id) AS final_pos FROM typed_entries)
GROUP BY time_id
HAVING count(*) > 1
