WITH marked AS (
    SELECT *, row_number() OVER lookups = 1 OR list_id IS DISTINCT FROM lag(list_id) OVER lookups
        OR list_name IS DISTINCT FROM lag(list_name) OVER lookups AS opens
    FROM flat_docs WHERE task_id IS NOT NULL
    WINDOW lookups AS (PARTITION BY task_id ORDER BY fetched_at, doc_pos)
),
versions AS (
    SELECT task_id, version_no, list_id, list_name, timezone('UTC', min(fetched_at)) AS valid_from, count(*) AS lookups
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY task_id ORDER BY fetched_at, doc_pos) AS version_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT task_id, version_no, list_id, list_name, valid_from,
    lead(valid_from) OVER (PARTITION BY task_id ORDER BY version_no) AS valid_to, lookups
FROM versions
