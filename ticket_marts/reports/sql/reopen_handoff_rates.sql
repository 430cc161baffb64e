-- uses: ticket_steps, latest_tickets
SELECT
    t.department_id,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT ticket_id) FILTER (s.resolved_at IS NULL AND resolved_before IS NOT NULL)
        AS reopened_tickets,
    count(DISTINCT ticket_id) FILTER (s.agent_id <> agent_before) AS handed_off_tickets,
    count(*) FILTER (s.agent_id <> agent_before) AS handoffs,
    reopened_tickets / tickets AS reopen_rate,
    handed_off_tickets / tickets AS handoff_rate
FROM ticket_steps s JOIN latest_tickets t USING (ticket_id)
GROUP BY t.department_id
