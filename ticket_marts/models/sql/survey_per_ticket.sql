-- uses: surveys_clean
SELECT
    ticket_id,
    max(customer_rating) AS customer_rating,
    max(feedback_sentiment) AS feedback_sentiment
FROM surveys_clean
GROUP BY ticket_id
