-- uses: fact_tickets
SELECT
    coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS created_month, count(*) AS tickets,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count, count(customer_rating) AS rated_tickets
FROM fact_tickets
GROUP BY ALL
