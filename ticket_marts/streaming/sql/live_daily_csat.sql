-- uses: surveys_clean
SELECT
    submitted_at::DATE AS submitted_date, count(*) AS surveys,
    avg(customer_rating) AS avg_customer_rating,
    count(*) FILTER (feedback_sentiment = 'NEGATIVE') AS negative_surveys
FROM surveys_clean
WHERE submitted_at IS NOT NULL
GROUP BY submitted_date
