-- uses: ticket_steps
SELECT agent_before AS from_agent_id, agent_id AS to_agent_id, count(*) AS handoffs
FROM ticket_steps
WHERE agent_id <> agent_before
GROUP BY agent_before, agent_id
