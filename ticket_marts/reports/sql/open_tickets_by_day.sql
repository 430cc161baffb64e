-- uses: latest_tickets, support_dates
SELECT
    support_date, ticket_id, department_id, agent_id,
    (support_date - created_at::DATE)::INT AS age_days
FROM support_dates
LEFT JOIN latest_tickets
    ON ticket_id IS NOT NULL
    AND created_at::DATE <= support_date
    AND coalesce(resolved_at::DATE, 'infinity') > support_date
