-- Terms that the other statements use. Each statement is run after this clause.
WITH RECURSIVE
newest_tickets AS (
    SELECT * EXCLUDE (subject, raw_subject, description) FROM ticket_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS FIRST, seq DESC) = 1
),
newest_metric_sets AS (
    SELECT * FROM metric_set_versions
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY updated_at DESC NULLS FIRST, seq DESC) = 1
),
newest_users AS (
    SELECT * FROM user_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS FIRST, seq DESC) = 1
),
facts_with_deleted AS (
    SELECT t.id AS ticket_id, t.created_at, t.updated_at, t.status, t.assignee_id, u.name,
        t.requester_id, t.organization_id, t.group_id, t.priority, t.ticket_type, t.channel,
        t.problem_id, t.followup_of, t.tags, t.satisfaction_rating, t.custom_fields,
        m.id AS metric_id, m.updated_at AS metric_updated_at, m.solved_at, m.replies, m.reopens,
        m.reply_time_in_minutes, m.first_resolution_time_in_minutes,
        m.full_resolution_time_in_minutes, m.agent_wait_time_in_minutes,
        m.requester_wait_time_in_minutes
    FROM newest_tickets t
    LEFT JOIN newest_metric_sets m ON m.ticket_id = t.id
    LEFT JOIN newest_users u ON u.id = t.assignee_id
),
facts AS (SELECT * FROM facts_with_deleted WHERE status IS DISTINCT FROM 'deleted'),
field_entries AS (
    SELECT seq, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (
        SELECT seq,
            if(json_type(fields) = 'ARRAY', json_extract(fields, '$[*]'), [fields]) AS entries
        FROM (SELECT DISTINCT seq, try_cast(custom_fields AS JSON) AS fields FROM ticket_versions)
    )
),
ticket_values AS (
    SELECT seq,
        if(json_type(rating, '$.score') = 'VARCHAR', rating ->> '$.score', NULL) AS score,
        if(json_type(entry, '$.value') = 'VARCHAR', entry ->> '$.value', NULL) AS tier
    FROM (SELECT DISTINCT seq, try_cast(satisfaction_rating AS JSON) AS rating FROM ticket_versions)
    LEFT JOIN (
        SELECT seq, arg_min(entry, entry_no) AS entry FROM field_entries
        WHERE try_cast((entry -> '$.id')::VARCHAR AS DOUBLE) = 9000000001
        GROUP BY seq
    ) USING (seq)
),
metric_values AS (
    SELECT DISTINCT seq, ticket_id, updated_at, replies,
        try_cast(regexp_extract(
            solved_at, '^(\d{4}-\d\d-\d\d([T ][\d:.]+)?)(Z|[+-][\d:]+)?$', 1) AS TIMESTAMP
        ) AS solved_at,
        try_cast((try_cast(COLUMNS('(.*)_time_in_minutes') AS JSON) -> '$.business')::VARCHAR
            AS DOUBLE) AS '\1_minutes'
    FROM metric_set_versions
),
measured AS (
    SELECT f.* EXCLUDE (solved_at), tv.score, tv.tier,
        mv.* EXCLUDE (seq, ticket_id, updated_at, replies),
        if(f.name = 'Bot', 'Bot', 'Support Team') AS assignee_group,
        coalesce(f.status IN ('solved', 'closed'), false) AS completed
    FROM facts f
    JOIN newest_tickets t ON t.id = f.ticket_id
    JOIN ticket_values tv ON tv.seq = t.seq
    LEFT JOIN newest_metric_sets m ON m.ticket_id = f.ticket_id
    LEFT JOIN metric_values mv ON mv.seq = m.seq
),
-- Completed tickets, with the 0-or-1 marks whose means are the scorecard's percentages.
done AS (
    SELECT *,
        CASE score WHEN 'good' THEN 1 WHEN 'bad' THEN 0 END::DOUBLE AS happy,
        CASE WHEN score IN ('good', 'bad') THEN 1 WHEN score = 'offered' THEN 0 END::DOUBLE
            AS rated,
        if(replies = 1, 1, 0)::DOUBLE AS one_touch
    FROM measured WHERE completed
),
week_done AS (SELECT * FROM done WHERE solved_at BETWEEN '2024-01-22' AND '2024-01-29'),
scoped AS (
    SELECT * FROM measured WHERE NOT completed OR solved_at BETWEEN '2024-01-22' AND '2024-01-29'
),
-- Quality per agent and per group at every report end that some statement asks about.
quality AS (
    SELECT report_end, if(grouping(name) = 0, 'agent', 'group') AS section,
        coalesce(name, assignee_group) AS label,
        count(*) AS solved_tickets,
        count(*) FILTER (tier = 'enterprise') AS enterprise_tickets,
        count(*) FILTER (tier = 'teams') AS teams_tickets,
        count(*) FILTER (score = 'good') AS good_ratings,
        count(*) FILTER (score = 'bad') AS bad_ratings,
        avg(happy) * 100 AS satisfaction_percentage,
        avg(rated) * 100 AS percentage_tickets_rated,
        avg(one_touch) * 100 AS one_touch_percentage,
        avg(reply_minutes) / 60 AS avg_first_reply_time,
        avg(requester_wait_minutes) / 60 AS avg_requester_wait_time,
        avg(agent_wait_minutes) / 60 AS avg_last_assignment_to_resolution_time,
        avg(full_resolution_minutes) / 60 AS avg_full_resolution_time
    FROM done
    JOIN (
        SELECT unnest(
            generate_series(TIMESTAMP '2023-10-09', TIMESTAMP '2024-01-29', INTERVAL 7 DAY)
            || [TIMESTAMP '2024-01-17 12:30:00']) AS report_end
    ) ON solved_at BETWEEN report_end - INTERVAL 7 DAY AND report_end
    GROUP BY GROUPING SETS ((report_end, name), (report_end, assignee_group))
    HAVING label IS NOT NULL
),
agent_cards AS (
    SELECT label AS name, * EXCLUDE (report_end, section, label)
    FROM quality WHERE section = 'agent' AND report_end = '2024-01-29'
),
group_counts AS (
    SELECT assignee_group,
        count(*) FILTER (completed) AS solved_tickets,
        count(*) FILTER (status IN ('open', 'pending')) AS backlog_tickets,
        count(*) FILTER (status = 'open') AS open_tickets,
        count(*) FILTER (status = 'pending') AS pending_tickets
    FROM scoped GROUP BY assignee_group
),
group_cards AS (
    SELECT g.*, q.* EXCLUDE (report_end, section, label, solved_tickets)
    FROM group_counts g
    LEFT JOIN quality q
        ON q.label = g.assignee_group AND q.section = 'group' AND q.report_end = '2024-01-29'
),
timeline AS (
    SELECT id AS ticket_id, updated_at, status, assignee_id, group_id
    FROM ticket_versions WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY seq DESC) = 1
),
-- The facts as each of the last two weekly runs saw them.
facts_at_run AS (
    WITH runs(run_at) AS (VALUES (TIMESTAMP '2024-01-22'), (TIMESTAMP '2024-01-29'))
    SELECT t.run_at, t.id AS ticket_id, t.seq AS ticket_seq, m.seq AS metric_seq, t.status,
        t.assignee_id, u.name, t.satisfaction_rating, t.custom_fields, m.solved_at, m.replies
    FROM (
        SELECT DISTINCT ON (run_at, id) * FROM ticket_versions JOIN runs ON fetched_at <= run_at
        ORDER BY updated_at DESC NULLS FIRST, seq DESC
    ) t
    LEFT JOIN (
        SELECT DISTINCT ON (run_at, ticket_id) *
        FROM metric_set_versions JOIN runs ON fetched_at <= run_at
        ORDER BY updated_at DESC NULLS FIRST, seq DESC
    ) m ON m.run_at = t.run_at AND m.ticket_id = t.id
    LEFT JOIN (
        SELECT DISTINCT ON (run_at, id) * FROM user_versions JOIN runs ON fetched_at <= run_at
        ORDER BY updated_at DESC NULLS FIRST, seq DESC
    ) u ON u.run_at = t.run_at AND u.id = t.assignee_id
    WHERE t.status IS DISTINCT FROM 'deleted'
),
judged_pages AS (
    SELECT page_no, fetched_at, url, reply,
        CASE
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(reply) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(reply, '$.tickets') IS DISTINCT FROM 'ARRAY' THEN 'no_tickets'
            ELSE 'ok'
        END AS verdict,
        if(verdict = 'ok' AND json_type(reply, '$.next_page') = 'VARCHAR',
            reply ->> '$.next_page', NULL) AS next_page
    FROM (SELECT *, try_cast(body AS JSON) AS reply FROM export_pages)
),
page_records AS (
    SELECT *,
        try_cast(regexp_extract(
            (record -> if(entity = 'metric_sets', '$.ticket_id', '$.id'))::VARCHAR,
            '^-?\d+$') AS BIGINT) AS record_key,
        try_cast(record ->> '$.updated_at' AS TIMESTAMP) AS updated_at
    FROM (
        SELECT page_no, fetched_at, entity, unnest(records) AS record,
            (generate_subscripts(records, 1) - 1)::INTEGER AS record_no
        FROM (
            SELECT page_no, fetched_at, unnest(['tickets', 'users', 'metric_sets']) AS entity,
                unnest([json_extract(reply, '$.tickets[*]'), json_extract(reply, '$.users[*]'),
                    json_extract(reply, '$.metric_sets[*]')]) AS records
            FROM judged_pages WHERE verdict = 'ok'
        )
    )
),
audiences AS (
    SELECT audience_id, organization_id, coalesce([c.email FOR c IN data], []) AS recipients
    FROM contact_lists
)
