-- uses: tickets_clean, surveys_clean, departments_clean, orphan_references
SELECT 'duplicate_ticket_ids' AS check_name, count(*) AS violations
FROM (SELECT 1 FROM tickets_clean GROUP BY ticket_id HAVING count(*) > 1)
UNION ALL
SELECT 'null_ticket_ids', count(*) FROM tickets_clean WHERE ticket_id IS NULL
UNION ALL
SELECT 'bad_first_response_times', count(*) FROM tickets_clean WHERE first_response_minutes < 0
UNION ALL
SELECT 'bad_resolution_times', count(*) FROM tickets_clean WHERE resolution_minutes < 0
UNION ALL
SELECT 'tickets_with_missing_agents', count(*) FROM orphan_references WHERE link = 'ticket_agent'
UNION ALL
SELECT 'tickets_with_missing_departments', count(*)
FROM orphan_references WHERE link = 'ticket_department'
UNION ALL
SELECT 'invalid_survey_ratings', count(*)
FROM surveys_clean WHERE customer_rating NOT BETWEEN 1 AND 5
UNION ALL
SELECT 'invalid_sla_hours', count(*) FROM departments_clean WHERE sla_hours <= 0
