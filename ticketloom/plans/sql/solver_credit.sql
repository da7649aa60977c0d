WITH solvers AS (
    SELECT d.ticket_id, d.solved_at, d.assignee_id, d.name, v.assignee_id AS solver_id
    FROM done d LEFT JOIN timeline v ON v.ticket_id = d.ticket_id AND v.updated_at <= d.solved_at
    WHERE d.solved_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.ticket_id ORDER BY v.updated_at DESC) = 1
)
SELECT s.*, u.name AS solver_name, solver_id IS DISTINCT FROM assignee_id AS reassigned
FROM solvers s LEFT JOIN user_versions u ON u.id = s.solver_id AND u.updated_at <= s.solved_at
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY u.updated_at DESC, u.seq DESC) = 1
