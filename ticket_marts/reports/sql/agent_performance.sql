-- uses: tickets_clean, dim_agents
SELECT
    agent_id, agent_name, team_name, count(*) AS tickets,
    avg(first_response_minutes) AS avg_first_response_minutes,
    avg(resolution_minutes) AS avg_resolution_minutes,
    sum(sla_breached_flag)::BIGINT AS sla_breach_count
FROM tickets_clean LEFT JOIN dim_agents USING (agent_id)
GROUP BY ALL
