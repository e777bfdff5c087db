WITH RECURSIVE ties AS (
    SELECT DISTINCT user_id,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM listings WHERE user_id IS NOT NULL
),
links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM ties a JOIN ties b USING (address)),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM ties
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = other
)
SELECT user_id, min(other) AS person_id, count(*) AS logins, coalesce(sum(ms), 0) / 3600000 AS person_hours
FROM reach LEFT JOIN (SELECT user_id AS other, sum(ms) AS ms FROM entries GROUP BY ALL) USING (other)
GROUP BY user_id
