-- uses: fact_tickets
SELECT
    department_id, sla_breached_flag, count(*) AS rated_tickets,
    count(*) FILTER (customer_rating = 1) AS rating_1,
    count(*) FILTER (customer_rating = 2) AS rating_2,
    count(*) FILTER (customer_rating = 3) AS rating_3,
    count(*) FILTER (customer_rating = 4) AS rating_4,
    count(*) FILTER (customer_rating = 5) AS rating_5,
    avg(customer_rating) AS avg_customer_rating
FROM fact_tickets
WHERE customer_rating IS NOT NULL
GROUP BY department_id, sla_breached_flag
