-- uses: tickets_clean, dim_agents
WITH RECURSIVE staff AS (
    SELECT
        agent_id,
        (SELECT min(m.agent_id) FROM dim_agents m WHERE m.agent_name = a.manager_name)
            AS manager_id,
        (SELECT count(*) FROM tickets_clean t WHERE t.agent_id = a.agent_id) AS tickets,
        (
            SELECT count(*) FROM tickets_clean t
            WHERE t.agent_id = a.agent_id AND sla_breached_flag = 1
        ) AS breaches
    FROM dim_agents a
    WHERE agent_id IS NOT NULL
), chains AS (
    SELECT agent_id AS member, agent_id AS head FROM staff
    UNION
    SELECT member, manager_id FROM chains JOIN staff ON agent_id = head
)
SELECT
    s.agent_id, s.manager_id,
    (
        SELECT CASE WHEN bool_or(head IS NULL) THEN count(head) - 1 END
        FROM chains WHERE member = s.agent_id
    )::INT AS depth,
    count(*) AS org_agents,
    sum(m.tickets)::BIGINT AS org_tickets,
    sum(m.breaches)::BIGINT AS org_breaches
FROM staff s JOIN chains ON head = s.agent_id JOIN staff m ON m.agent_id = member
GROUP BY s.agent_id, s.manager_id
