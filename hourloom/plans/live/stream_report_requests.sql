SELECT request_id, user_name, count(*) AS entries, sum(ms) / 3600000 AS hours
FROM requested_facts
GROUP BY ALL
