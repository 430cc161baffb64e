-- uses: tickets_clean, dim_calendar
SELECT
    business_day_flag, count(*) AS tickets,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count, avg(sla_breached_flag) AS breach_rate,
    avg(first_response_minutes) AS avg_first_response_minutes,
    avg(resolution_minutes) AS avg_resolution_minutes
FROM tickets_clean LEFT JOIN dim_calendar ON calendar_date = created_at::DATE
GROUP BY ALL
