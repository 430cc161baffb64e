-- uses: latest_tickets, surveys_clean
SELECT 'ticket_agent' AS link, ticket_id AS child_id, agent_id AS missing_id
FROM latest_tickets t
WHERE NOT EXISTS (SELECT 1 FROM raw_agents a WHERE a.agent_id = t.agent_id)
UNION ALL
SELECT 'ticket_department', ticket_id, department_id
FROM latest_tickets t
WHERE NOT EXISTS (SELECT 1 FROM raw_departments d WHERE d.department_id = t.department_id)
UNION ALL
SELECT 'survey_ticket', survey_id, ticket_id
FROM surveys_clean s
WHERE NOT EXISTS (SELECT 1 FROM raw_tickets t WHERE t.ticket_id = s.ticket_id)
