SELECT kind, missing_id, count(*) AS referrers
FROM (
    SELECT 'assignee' AS kind, assignee_id AS missing_id FROM facts
    WHERE assignee_id NOT IN (SELECT id FROM user_versions)
    UNION ALL SELECT 'requester', requester_id FROM facts
    WHERE requester_id NOT IN (SELECT id FROM user_versions)
    UNION ALL SELECT 'problem', problem_id FROM facts
    WHERE problem_id NOT IN (SELECT id FROM ticket_versions)
    UNION ALL SELECT 'followup', followup_of FROM facts
    WHERE followup_of NOT IN (SELECT id FROM ticket_versions)
    UNION ALL SELECT 'metric_set', ticket_id FROM facts
    WHERE ticket_id NOT IN (SELECT ticket_id FROM metric_set_versions)
    UNION ALL SELECT DISTINCT 'ticket', ticket_id FROM metric_set_versions
    WHERE ticket_id NOT IN (SELECT id FROM ticket_versions)
)
WHERE missing_id IS NOT NULL GROUP BY ALL
