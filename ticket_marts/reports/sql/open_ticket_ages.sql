-- uses: tickets_clean
SELECT
    ticket_id, department_id, agent_id, priority, sla_target_hours,
    created_at + to_hours(sla_target_hours) AS due_at,
    (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(created_at)) / 3.6e9 AS ticket_age_hours,
    sla_breached_flag = 1 AS overdue
FROM tickets_clean
WHERE created_at IS NOT NULL AND resolved_at IS NULL
