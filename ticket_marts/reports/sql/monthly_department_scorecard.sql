-- uses: fact_tickets
WITH monthly AS (
    SELECT
        date_trunc('month', created_at)::DATE AS month_start, department_id, count(*) AS tickets,
        sum(sla_breached_flag)::DOUBLE / count(*) AS breach_rate,
        avg(customer_rating) AS avg_customer_rating
    FROM fact_tickets
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    coalesce(p.tickets, 0) AS previous_tickets,
    p.breach_rate AS previous_breach_rate,
    (
        SELECT 1 + count(*) FROM monthly o
        WHERE o.month_start = m.month_start AND o.breach_rate < m.breach_rate
    )::INT AS place
FROM monthly m
LEFT JOIN monthly p
    ON p.department_id IS NOT DISTINCT FROM m.department_id
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
