-- uses: tickets_clean, latest_tickets
SELECT
    c.* EXCLUDE (first_response_minutes, resolution_minutes, sla_target_hours, sla_breached_flag),
    load_id, row_seq
FROM tickets_clean c JOIN latest_tickets l ON c.ticket_id IS NOT DISTINCT FROM l.ticket_id
