-- uses: surveys_clean, latest_tickets
SELECT
    survey_id, ticket_id, agent_id, department_id, customer_rating, feedback_sentiment,
    (epoch_us(submitted_at) - epoch_us(resolved_at)) / 3.6e9 AS hours_after_resolution
FROM surveys_clean JOIN latest_tickets USING (ticket_id)
