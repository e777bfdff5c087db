SELECT user_name, count(*) AS entries, sum(ms)::BIGINT AS total_ms, sum(ms) / 3600000 AS hours
FROM entries
WHERE user_name IS NOT NULL
GROUP BY ALL
