-- uses: fact_tickets, support_dates
SELECT
    support_date, span_days, count(created_date) AS tickets,
    coalesce(sum(sla_breached_flag), 0)::BIGINT AS sla_breach_count,
    avg(sla_breached_flag) AS breach_rate,
    avg(resolution_minutes) AS avg_resolution_minutes,
    avg(customer_rating) AS avg_customer_rating
FROM (SELECT support_date, unnest([7, 28]) AS span_days FROM support_dates)
LEFT JOIN fact_tickets ON created_date <= support_date AND created_date > support_date - span_days
GROUP BY support_date, span_days
