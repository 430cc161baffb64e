-- uses: fact_tickets
SELECT
    grouping(department_id) = 0 AS by_department,
    grouping(priority) = 0 AS by_priority,
    grouping(channel) = 0 AS by_channel,
    department_id, priority, channel,
    count(*) AS tickets, count(DISTINCT customer_id) AS customers,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count, avg(customer_rating) AS avg_customer_rating
FROM fact_tickets
GROUP BY CUBE (department_id, priority, channel)
HAVING count(*) > 0
