SELECT q.request_id, q.team_id,
    coalesce(string_agg(user_id::VARCHAR, ',' ORDER BY member_no), '') AS assignees,
    count(user_id)::INT AS assignee_count
FROM valid_requests q LEFT JOIN requested_members USING (request_id)
GROUP BY ALL
