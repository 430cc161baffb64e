SELECT 'duplicate_ticket_ids' AS check_name, count(*) AS violations
FROM (SELECT 1 FROM raw_tickets GROUP BY ticket_id HAVING count(*) > 1)
UNION ALL
SELECT 'null_ticket_ids', count(*) FROM raw_tickets WHERE ticket_id IS NULL
UNION ALL
SELECT 'bad_first_response_times', count(*) FROM raw_tickets WHERE first_response_at < created_at
UNION ALL
SELECT 'bad_resolution_times', count(*) FROM raw_tickets WHERE resolved_at < created_at
UNION ALL
SELECT 'tickets_with_missing_agents', count(*) FROM raw_tickets t
WHERE NOT EXISTS (SELECT 1 FROM raw_agents a WHERE a.agent_id = t.agent_id)
UNION ALL
SELECT 'tickets_with_missing_departments', count(*) FROM raw_tickets t
WHERE NOT EXISTS (SELECT 1 FROM raw_departments d WHERE d.department_id = t.department_id)
UNION ALL
SELECT 'invalid_survey_ratings', count(*) FROM raw_surveys WHERE customer_rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'invalid_sla_hours', count(*) FROM raw_departments WHERE sla_hours <= 0
