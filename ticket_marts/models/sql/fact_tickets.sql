-- uses: tickets_clean, survey_per_ticket
SELECT
    ticket_id, customer_id, department_id, agent_id, created_at, first_response_at, resolved_at,
    created_at::DATE AS created_date, resolved_at::DATE AS resolved_date,
    priority, status, channel, issue_type, first_response_minutes, resolution_minutes,
    sla_target_hours, sla_breached_flag, customer_rating, feedback_sentiment
FROM tickets_clean LEFT JOIN survey_per_ticket USING (ticket_id)
