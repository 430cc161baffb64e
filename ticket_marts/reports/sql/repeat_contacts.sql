-- uses: latest_tickets
SELECT
    t.ticket_id, t.customer_id, t.issue_type,
    last(e.ticket_id ORDER BY e.created_at, e.ticket_id) AS previous_ticket_id,
    min(epoch_us(t.created_at) - epoch_us(e.created_at)) / 3.6e9 AS hours_since_previous,
    count(*) AS recent_contacts
FROM latest_tickets t
JOIN latest_tickets e
    ON e.customer_id = t.customer_id AND e.issue_type = t.issue_type
    AND e.created_at BETWEEN t.created_at - INTERVAL 168 HOUR AND t.created_at
    AND (e.created_at < t.created_at OR e.ticket_id < t.ticket_id)
WHERE t.ticket_id IS NOT NULL AND e.ticket_id IS NOT NULL
GROUP BY t.ticket_id, t.customer_id, t.issue_type
