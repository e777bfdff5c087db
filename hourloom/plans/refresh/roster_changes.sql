WITH newest AS (SELECT account_id, max(response_id) AS response_id FROM team_responses GROUP BY ALL),
earlier AS (
    SELECT * FROM members SEMI JOIN newest USING (account_id) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, user_id ORDER BY member_no) = 1
),
later AS (
    SELECT * FROM response_members SEMI JOIN newest USING (response_id) WHERE team_pos = 0 AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, user_id ORDER BY member_pos) = 1
)
SELECT account_id, user_id,
    CASE WHEN a.user_id IS NULL THEN 'joined' WHEN b.user_id IS NULL THEN 'left' ELSE 'renamed' END AS change_kind,
    a.user_name AS old_name, b.user_name AS new_name
FROM earlier a FULL JOIN later b USING (account_id, user_id)
WHERE a.user_id IS NULL OR b.user_id IS NULL OR a.user_name IS DISTINCT FROM b.user_name
