-- uses: tickets_clean
SELECT * FROM (
    SELECT
        ticket_id, department_id, agent_id, created_at + to_hours(sla_target_hours) AS due_at,
        CASE
            WHEN resolved_at > due_at AND resolved_at >= created_at THEN 'resolved_late'
            WHEN resolved_at IS NULL AND (SELECT max(ingestion_ts)::DATE FROM raw_tickets) > due_at
                THEN 'overdue'
        END AS alert
    FROM tickets_clean
    WHERE ticket_id IS NOT NULL
)
WHERE alert IS NOT NULL
