-- uses: fact_tickets
SELECT
    customer_id, count(*) AS tickets, count(*) FILTER (resolved_at IS NULL) AS unresolved,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at,
    avg(customer_rating) AS avg_customer_rating,
    (
        SELECT issue_type FROM fact_tickets o
        WHERE o.customer_id = f.customer_id AND issue_type IS NOT NULL
        GROUP BY issue_type
        ORDER BY count(*) DESC, issue_type
        LIMIT 1
    ) AS top_issue_type
FROM fact_tickets f
WHERE customer_id IS NOT NULL
GROUP BY customer_id
