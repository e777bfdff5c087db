SELECT request_id, user_name,
    coalesce(sum(ms) FILTER (fetched_at <= requested_at), 0) / 3600000 AS reported_hours,
    count(*) FILTER (fetched_at > requested_at) AS late_entries,
    sum(ms) FILTER (fetched_at > requested_at) / 3600000 AS late_hours
FROM requested_facts
GROUP BY request_id, user_name
HAVING late_entries > 0
