-- Views that the statements beside the jobs share (DuckDB). Local times are those of America/Sao_Paulo.
WITH parsed_entries AS (
    SELECT *,
        assignee.id AS user_id,
        assignee.username AS user_name,
        CASE WHEN json_valid(task) THEN task ->> '$.id' END AS task_id,
        CASE WHEN json_valid(task) THEN task ->> '$.name' END AS task_name,
        CASE WHEN regexp_full_match(time_start, '-?[0-9]{1,13}') THEN time_start::BIGINT END AS start_ms,
        CASE WHEN regexp_full_match(time_end, '-?[0-9]{1,13}') THEN time_end::BIGINT END AS end_ms,
        CASE WHEN regexp_full_match(time_duration, '-?[0-9]{1,13}') THEN time_duration::BIGINT END AS ms
    FROM time_entries
),
typed_entries AS (
    SELECT *,
        timezone('America/Sao_Paulo', timezone('UTC', epoch_ms(start_ms))) AS local_start,
        local_start::DATE AS work_date,
        date_trunc('week', local_start)::DATE AS week_start,
        date_trunc('month', local_start)::DATE AS month_start
    FROM parsed_entries
),
entries AS (
    SELECT * FROM typed_entries WHERE task_id IS NOT NULL AND start_ms IS NOT NULL AND ms IS NOT NULL
),
timed_entries AS (
    SELECT * REPLACE (start_ms + ms AS end_ms)
    FROM typed_entries
    WHERE user_id IS NOT NULL AND start_ms IS NOT NULL AND ms > 0
),
flat_docs AS (
    SELECT *, task_space.id AS space_id, task_folder.id AS folder_id,
        task_list.id AS list_id, task_list.name AS list_name
    FROM task_docs
),
current_tasks AS (
    SELECT * FROM flat_docs WHERE task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY doc_pos DESC) = 1
),
facts AS (
    SELECT e.*, t.space_id, t.folder_id, t.list_id, t.list_name AS project
    FROM entries e LEFT JOIN current_tasks t USING (task_id)
),
members AS (
    SELECT account_id, team_id, member_no::INT AS member_no,
        listing.user.id AS user_id, listing.user.username AS user_name, listing.user.email AS email
    FROM (
        SELECT account_id, teams[1].id AS team_id,
            unnest(teams[1].members) AS listing, generate_subscripts(teams[1].members, 1) AS member_no
        FROM rosters
    )
),
listings AS (
    SELECT account_id, team_pos::INT AS team_pos, team_id, member_pos::INT AS member_pos,
        listing.user.id AS user_id, listing.user.username AS user_name, listing.user.email AS email
    FROM (
        SELECT account_id, team_pos, team.id AS team_id,
            unnest(team.members) AS listing, generate_subscripts(team.members, 1) - 1 AS member_pos
        FROM (SELECT account_id, unnest(teams) AS team, generate_subscripts(teams, 1) - 1 AS team_pos FROM rosters)
    )
),
member_facts AS (
    SELECT * FROM facts SEMI JOIN members USING (team_id, user_id)
),
billed_facts AS (
    SELECT * FROM member_facts
    WHERE local_start BETWEEN TIMESTAMP '2018-11-01' AND TIMESTAMP '2019-02-28 23:59:59'
),
entry_runs AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(TRY_CAST(body AS JSON), '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
        END AS reason
    FROM entry_payloads
),
run_scopes AS (
    SELECT DISTINCT run_id, team_id, from_ms, to_ms, TRY_CAST(unnest(string_split(assignees, ',')) AS BIGINT) AS user_id
    FROM entry_runs WHERE reason IS NULL
),
run_entries AS (
    SELECT run_id, item_pos::INT AS item_pos, team_id,
        item ->> '$.id' AS time_id,
        coalesce((item ->> '$.task') = '0', false) AS blocked,
        item ->> '$.task.id' AS task_id,
        item ->> '$.task.name' AS task_name,
        item ->> '$.description' AS description,
        nullif(regexp_extract(item ->> '$.start', '^-?[0-9]{1,13}$'), '')::BIGINT AS start_ms,
        nullif(regexp_extract(item ->> '$.end', '^-?[0-9]{1,13}$'), '')::BIGINT AS end_ms,
        nullif(regexp_extract(item ->> '$.duration', '^-?[0-9]{1,13}$'), '')::BIGINT AS duration_ms,
        TRY_CAST(item ->> '$.user.id' AS BIGINT) AS user_id,
        item ->> '$.user.username' AS user_name
    FROM (
        SELECT run_id, team_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos
        FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.data[*]') AS items FROM entry_runs WHERE reason IS NULL)
    )
),
stored_entries AS (
    SELECT time_id, team_id, user_id, task_id, time_description AS description, start_ms, ms AS duration_ms,
        NULL::BIGINT AS last_run_id
    FROM typed_entries
    QUALIFY row_number() OVER (PARTITION BY time_id ORDER BY entry_pos DESC) = 1
),
upserted_entries AS (
    SELECT * FROM stored_entries ANTI JOIN run_entries USING (time_id)
    UNION ALL
    SELECT time_id, team_id, user_id, task_id, description, start_ms, duration_ms, run_id
    FROM run_entries WHERE time_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY time_id ORDER BY run_id DESC, item_pos DESC) = 1
),
run_tasks AS (
    SELECT run_id, task_key,
        doc ->> '$.id' AS task_id, doc ->> '$.name' AS task_name, doc ->> '$.parent' AS parent_id,
        doc ->> '$.space.id' AS space_id, doc ->> '$.folder.id' AS folder_id,
        doc ->> '$.list.id' AS list_id, doc ->> '$.list.name' AS list_name, doc ->> '$.err' AS err,
        key_pos, json_type(doc) AS doc_type
    FROM (
        SELECT run_id, answer.key AS task_key, answer.value AS doc, answer.id AS key_pos
        FROM (SELECT * FROM task_payloads WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT') p,
            json_each(TRY_CAST(p.body AS JSON)) answer
        QUALIFY row_number() OVER (PARTITION BY run_id, answer.key ORDER BY answer.id DESC) = 1
    )
),
team_responses AS (
    SELECT response_id, account_id, json_extract(TRY_CAST(body AS JSON), '$.teams[*]') AS teams
    FROM team_payloads
    WHERE http_status = 200 AND json_type(TRY_CAST(body AS JSON), '$.teams') = 'ARRAY'
),
response_members AS (
    SELECT response_id, account_id, team_pos::INT AS team_pos, team_id, member_pos::INT AS member_pos,
        TRY_CAST(listing ->> '$.user.id' AS BIGINT) AS user_id,
        listing ->> '$.user.username' AS user_name,
        listing ->> '$.user.email' AS email
    FROM (
        SELECT response_id, account_id, team_pos, team ->> '$.id' AS team_id,
            unnest(json_extract(team, '$.members[*]')) AS listing,
            generate_subscripts(json_extract(team, '$.members[*]'), 1) - 1 AS member_pos
        FROM (
            SELECT response_id, account_id, unnest(teams) AS team, generate_subscripts(teams, 1) - 1 AS team_pos
            FROM team_responses
        )
    )
),
typed_requests AS (
    SELECT q.*, z.name AS zone, r.teams[1].id AS team_id, len(r.teams[1].members) AS team_size,
        coalesce(member_choice, '') = '' AS everyone,
        nullif(regexp_extract(member_choice, '^-?[0-9]{1,13}$'), '')::BIGINT AS chosen_no,
        TRY_CAST(regexp_extract(start_text, '^20[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) AS first_day,
        CASE
            WHEN coalesce(end_text, '') = '' THEN timezone(z.name, requested_at)::DATE
            ELSE TRY_CAST(regexp_extract(end_text, '^20[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE)
        END AS final_day
    FROM (SELECT DISTINCT * FROM report_requests) q
    LEFT JOIN pg_timezone_names() z ON z.name = q.time_zone
    LEFT JOIN rosters r USING (account_id)
),
vetted_requests AS (
    SELECT *,
        CASE
            WHEN zone IS NULL THEN 'bad_zone'
            WHEN first_day IS NULL THEN 'bad_start'
            WHEN final_day IS NULL THEN 'bad_end'
            WHEN first_day > final_day THEN 'reversed'
            WHEN team_id IS NULL THEN 'no_team'
            WHEN everyone OR chosen_no BETWEEN 1 AND team_size THEN 'valid'
            ELSE 'bad_member'
        END AS verdict
    FROM typed_requests
),
-- DuckDB reads a wall-clock time that happens twice as the later one, so the hour before is tried first.
zone_days AS (
    SELECT zone, day,
        epoch_ms(timezone(zone, midnight)) - CASE WHEN timezone(zone, to_timestamp(
            epoch(timezone(zone, midnight)) - 3600)) = midnight THEN 3600000 ELSE 0 END AS first_ms,
        epoch_ms(timezone(zone, eod)) - CASE WHEN timezone(zone, to_timestamp(
            epoch(timezone(zone, eod)) - 3600)) = eod THEN 3600000 ELSE 0 END AS eod_ms
    FROM (
        SELECT zone, midnight, midnight::DATE AS day, midnight + INTERVAL 86399 SECOND AS eod
        FROM (
            SELECT DISTINCT zone, unnest(generate_series(first_day, final_day + 1, INTERVAL 1 DAY)) AS midnight
            FROM vetted_requests WHERE verdict = 'valid'
        )
    )
),
valid_requests AS (
    SELECT q.*, a.first_ms AS from_ms, b.eod_ms AS to_ms
    FROM vetted_requests q
    JOIN zone_days a ON a.zone = q.zone AND a.day = q.first_day
    JOIN zone_days b ON b.zone = q.zone AND b.day = q.final_day
    WHERE verdict = 'valid'
),
requested_members AS (
    SELECT q.*, m.member_no, m.user_id, m.user_name
    FROM valid_requests q JOIN members m USING (account_id)
    WHERE everyone OR chosen_no = m.member_no
),
requested_facts AS (
    SELECT request_id, requested_at, first_day, final_day, f.user_name, fetched_at, project, ms,
        timezone(zone, timezone('UTC', epoch_ms(start_ms)))::DATE AS work_date
    FROM (SELECT DISTINCT * EXCLUDE (member_no, user_name) FROM requested_members) q
    JOIN facts f USING (team_id, user_id)
    WHERE start_ms BETWEEN from_ms AND to_ms AND f.user_name IS NOT NULL
)
