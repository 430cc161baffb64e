-- uses: handoff_routes
WITH RECURSIVE links AS (
    SELECT from_agent_id AS here, to_agent_id AS there FROM handoff_routes
    UNION SELECT to_agent_id, from_agent_id FROM handoff_routes
), reachable AS (
    SELECT here AS agent_id, here AS other FROM links
    UNION SELECT agent_id, there FROM reachable JOIN links ON here = other
), members AS (
    SELECT agent_id, min(other) AS group_id, count(*) AS group_agents
    FROM reachable
    GROUP BY agent_id
)
SELECT
    *,
    (
        SELECT sum(handoffs) FROM handoff_routes JOIN members o ON o.agent_id = to_agent_id
        WHERE o.group_id = m.group_id
    )::BIGINT AS group_handoffs
FROM members m
