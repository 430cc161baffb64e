-- uses: tickets_clean
SELECT
    department_id, created_at::DATE AS created_date, count(*) AS tickets,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count, avg(sla_breached_flag) AS breach_rate
FROM tickets_clean
GROUP BY ALL
