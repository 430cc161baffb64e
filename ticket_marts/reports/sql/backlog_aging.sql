-- uses: open_tickets_by_day
SELECT
    support_date,
    count(ticket_id) AS open_backlog,
    count(*) FILTER (age_days BETWEEN 0 AND 1) AS age_0_1,
    count(*) FILTER (age_days BETWEEN 2 AND 7) AS age_2_7,
    count(*) FILTER (age_days BETWEEN 8 AND 30) AS age_8_30,
    count(*) FILTER (age_days > 30) AS age_over_30,
    max(age_days) AS oldest_age_days
FROM open_tickets_by_day
GROUP BY support_date
