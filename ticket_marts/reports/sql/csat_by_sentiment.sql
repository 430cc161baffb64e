-- uses: fact_tickets
SELECT
    feedback_sentiment, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share,
    avg(customer_rating) AS avg_customer_rating
FROM fact_tickets
WHERE customer_rating IS NOT NULL
GROUP BY feedback_sentiment
