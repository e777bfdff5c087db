SELECT team_id, timezone('UTC', fetched_at) AS fetched_at,
    count(*) AS entries, count(*) FILTER (task = '0') AS blocked, count(DISTINCT task_id) AS tasks
FROM typed_entries
GROUP BY ALL
