-- A start lies in a repeated last hour if the wall clock read the same an hour before.
SELECT entry_pos, team_id, user_id, work_date, start_ms, ms / 3600000 AS hours
FROM entries
WHERE local_start::TIME > TIME '23:59:59'
    OR local_start = timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(start_ms - 3600000)))
