WITH disabled AS (
    SELECT id FROM newest_users u WHERE user_role = 'end-user' AND NOT active
        AND NOT EXISTS (SELECT 1 FROM ticket_versions WHERE assignee_id = u.id)
), histories AS (
    SELECT 'tickets' AS entity, id, count(*) AS row_count,
        coalesce(bool_or(requester_id IN (SELECT id FROM disabled)), false) AS erased,
        count(requester_id) + count(subject) + count(raw_subject) + count(description) AS personal,
        count(*) FILTER (json_type(rating, '$.score') = 'VARCHAR') AS scored_rows,
        count(*) FILTER (json_type(rating, '$.comment') = 'VARCHAR') AS comments
    FROM (SELECT *, try_cast(satisfaction_rating AS JSON) AS rating FROM ticket_versions)
    GROUP BY id
    UNION ALL
    SELECT 'users', id, count(*), id IN (SELECT id FROM disabled), count(name) + count(email), 0, 0
    FROM user_versions GROUP BY id
)
SELECT entity, id AS record_key, erased, row_count, if(erased, 0, personal) AS personal_values,
    scored_rows, if(erased, 0, comments) AS comment_rows
FROM histories
