WITH chosen AS (
    SELECT f.team_id, f.ms, f.project AS current_project, d.list_name AS booked_project
    FROM facts f LEFT JOIN flat_docs d USING (task_id)
    QUALIFY row_number() OVER (
        PARTITION BY entry_pos
        ORDER BY CASE WHEN epoch_us(d.fetched_at) <= start_ms * 1000 THEN (d.fetched_at, doc_pos) END DESC NULLS LAST,
            d.fetched_at, doc_pos
    ) = 1
)
SELECT team_id, booked_project, current_project, count(*) AS entries, sum(ms) / 3600000 AS hours
FROM chosen
GROUP BY ALL
