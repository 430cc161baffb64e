-- uses: tickets_clean
SELECT
    channel, isodow(created_at)::INT AS weekday_num, hour(created_at)::INT AS hour_num,
    count(*) AS tickets, count(*) - count(first_response_at) AS unanswered,
    avg(first_response_minutes) AS avg_first_response_minutes
FROM tickets_clean
WHERE created_at IS NOT NULL
GROUP BY ALL
