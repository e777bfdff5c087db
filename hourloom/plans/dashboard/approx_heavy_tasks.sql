SELECT team_id, task_id, count(*) AS estimated_entries,
    (sum(count(*)) OVER (PARTITION BY team_id))::BIGINT AS team_entries
FROM entries
GROUP BY team_id, task_id
QUALIFY estimated_entries * 20 >= team_entries
