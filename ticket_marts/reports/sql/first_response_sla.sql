-- uses: tickets_clean
SELECT
    ticket_id, t.department_id, agent_id, first_response_minutes,
    coalesce(listed.minutes, 0) AS response_target_minutes,
    CASE
        WHEN first_response_at < created_at THEN 0
        WHEN coalesce(first_response_at, TIMESTAMP '2025-04-01')
            > created_at + to_minutes(response_target_minutes) THEN 1
        ELSE 0
    END AS response_breached_flag
FROM tickets_clean t
LEFT JOIN (
    SELECT department_id, response_target_minutes AS minutes FROM response_targets
    QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY load_id DESC, row_seq DESC) = 1
) listed ON t.department_id IS NOT DISTINCT FROM listed.department_id
