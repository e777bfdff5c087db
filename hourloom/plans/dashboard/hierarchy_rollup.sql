SELECT CASE grouping(space_id, folder_id, list_id)
        WHEN 0 THEN 'list' WHEN 1 THEN 'folder' WHEN 3 THEN 'space' ELSE 'all'
    END AS rollup_level,
    space_id, folder_id, list_id, count(*) AS entries, count(DISTINCT user_id) AS people, sum(ms) / 3600000 AS hours
FROM facts
GROUP BY ROLLUP (space_id, folder_id, list_id)
HAVING count(*) > 0
