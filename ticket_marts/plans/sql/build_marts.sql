-- uses: fact_tickets, dim_agents, dim_departments, dim_calendar
SELECT 'stg_tickets' AS model, 'view' AS kind, 15 AS column_count, count(*) AS row_count
FROM tickets_clean
UNION ALL SELECT 'stg_agents', 'view', 9, count(*) FROM agents_clean
UNION ALL SELECT 'stg_departments', 'view', 5, count(*) FROM departments_clean
UNION ALL SELECT 'stg_calendar', 'view', 10, count(*) FROM calendar_clean
UNION ALL SELECT 'stg_surveys', 'view', 7, count(*) FROM surveys_clean
UNION ALL SELECT 'dim_agents', 'table', 7, count(*) FROM dim_agents
UNION ALL SELECT 'dim_departments', 'table', 3, count(*) FROM dim_departments
UNION ALL SELECT 'dim_calendar', 'table', 8, count(*) FROM dim_calendar
UNION ALL SELECT 'fact_tickets', 'table', 19, count(*) FROM fact_tickets
UNION ALL SELECT 'fct_support_daily', 'table', 8, count(*) FROM dim_calendar
