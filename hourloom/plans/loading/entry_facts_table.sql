SELECT entry_pos, time_id, time_description, task_id, task_name, user_id, user_name, local_start,
    timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(end_ms))) AS local_end,
    work_date, ms AS duration_ms, ms / 3600000 AS hours, space_id, folder_id, list_id, project AS list_name
FROM facts
