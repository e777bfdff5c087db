WITH shares AS (
    SELECT user_name, project, sum(ms) / 3600000 AS hours,
        (sum(ms) / 3600000) / nullif(sum(sum(ms)) OVER (PARTITION BY user_name) / 3600000, 0) AS fraction
    FROM facts WHERE user_name IS NOT NULL
    GROUP BY user_name, project
)
-- DuckDB maps case letter by letter, so the one letter here that becomes two is spelled out.
SELECT DISTINCT user_name, 0::BIGINT AS line_no, '>>>>>>>> ' || upper(replace(user_name, 'ß', 'SS')) AS line_text
FROM shares
UNION ALL
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY project),
    '### ' || project || repeat(' ', 20 - length(project)) || printf(' | %4.1f hrs | ', hours)
        || coalesce(printf('%5.2f%%', fraction * 100), [' -inf%', '  nan%', '  inf%'][sign(hours) + 2])
FROM shares WHERE project IS NOT NULL
