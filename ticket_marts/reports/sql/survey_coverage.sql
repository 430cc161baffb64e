-- uses: latest_tickets, latest_surveys
SELECT
    department_id,
    count(*) AS resolved_tickets,
    count(*) FILTER (answers > 0) AS surveyed_tickets,
    count(*) FILTER (ratings > 0) AS rated_tickets,
    rated_tickets / resolved_tickets AS response_rate,
    avg(wait / 3.6e9) AS avg_hours_to_survey
FROM (
    SELECT
        t.ticket_id, department_id,
        count(s.ticket_id) AS answers,
        count(*) FILTER (customer_rating BETWEEN 1 AND 5) AS ratings,
        min(epoch_us(submitted_at) - epoch_us(resolved_at))
            FILTER (customer_rating BETWEEN 1 AND 5 AND submitted_at >= resolved_at) AS wait
    FROM latest_tickets t LEFT JOIN latest_surveys s ON s.ticket_id = t.ticket_id
    WHERE resolved_at IS NOT NULL
    GROUP BY t.ticket_id, department_id
)
GROUP BY department_id
