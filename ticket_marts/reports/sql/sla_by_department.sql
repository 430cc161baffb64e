-- uses: tickets_clean, dim_departments
SELECT
    department_id, department_name, count(*) AS tickets,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count, avg(sla_breached_flag) AS breach_rate
FROM tickets_clean LEFT JOIN dim_departments USING (department_id)
GROUP BY ALL
