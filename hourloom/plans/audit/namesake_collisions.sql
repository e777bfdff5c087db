SELECT kind, shared_name, owner_id, count(*) OVER (PARTITION BY kind, shared_name) AS owners,
    sum(ms) / 3600000 AS hours
FROM (
    SELECT 'person' AS kind, user_name AS shared_name, user_id::VARCHAR AS owner_id, ms FROM facts
    UNION ALL
    SELECT 'project', project, list_id, ms FROM facts
)
WHERE shared_name IS NOT NULL AND owner_id IS NOT NULL
GROUP BY kind, shared_name, owner_id
QUALIFY owners > 1
