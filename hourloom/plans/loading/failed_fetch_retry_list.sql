SELECT run_id, team_id, from_ms, to_ms, reason, (
    SELECT min(later.run_id) FROM entry_runs later
    WHERE later.reason IS NULL AND later.run_id > r.run_id AND later.team_id = r.team_id
        AND later.from_ms = r.from_ms AND later.to_ms = r.to_ms AND later.assignees = r.assignees
) AS recovered_by
FROM entry_runs r
WHERE reason IS NOT NULL
