-- uses: tickets_clean, agents_clean, departments_clean, dim_calendar, orphan_references
SELECT
    model, column_name,
    CASE WHEN value IS NULL THEN 'not_null' ELSE 'unique' END AS test_name,
    value, count(*) AS row_count
FROM (
    SELECT 'stg_tickets' AS model, 'ticket_id' AS column_name, ticket_id AS value FROM tickets_clean
    UNION ALL SELECT 'stg_agents', 'agent_id', agent_id FROM agents_clean
    UNION ALL SELECT 'stg_departments', 'department_id', department_id FROM departments_clean
    UNION ALL SELECT 'fact_tickets', 'ticket_id', ticket_id FROM tickets_clean
    UNION ALL SELECT 'dim_calendar', 'calendar_date', calendar_date::VARCHAR FROM dim_calendar
)
GROUP BY model, column_name, value
HAVING value IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_tickets', replace(link, 'ticket_', '') || '_id', 'relationships', missing_id, count(*)
FROM orphan_references
WHERE link <> 'survey_ticket' AND missing_id IS NOT NULL
GROUP BY link, missing_id
