-- uses: latest_tickets, support_dates
SELECT
    support_date, department_id,
    count(*) FILTER (created_at::DATE = support_date) AS tickets_created,
    count(*) FILTER (resolved_at::DATE = support_date) AS tickets_resolved,
    count(*) FILTER (
        created_at::DATE <= support_date AND coalesce(resolved_at::DATE, 'infinity') > support_date
    ) AS open_backlog
FROM support_dates JOIN latest_tickets ON ticket_id IS NOT NULL
GROUP BY support_date, department_id
