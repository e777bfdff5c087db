WITH RECURSIVE ties AS (SELECT DISTINCT user_id, list_id FROM facts WHERE user_id IS NOT NULL),
links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM ties a JOIN ties b USING (list_id)),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM ties
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = other
),
grouped AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_people, count(DISTINCT list_id) AS group_lists
    FROM grouped JOIN ties USING (user_id) GROUP BY ALL
)
SELECT * FROM grouped JOIN sizes USING (group_id)
