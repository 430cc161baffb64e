-- uses: tickets_clean
SELECT
    department_id,
    row_number() OVER (
        PARTITION BY department_id ORDER BY sum(sla_breached_flag) DESC, agent_id
    )::INT AS place,
    agent_id, count(*) AS tickets,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count, avg(sla_breached_flag) AS breach_rate
FROM tickets_clean
WHERE agent_id IS NOT NULL
GROUP BY department_id, agent_id
HAVING sum(sla_breached_flag) > 0
QUALIFY place <= 10
