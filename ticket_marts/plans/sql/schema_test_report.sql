-- uses: schema_test_failures
SELECT
    model, column_name, test_name,
    CASE test_name
        WHEN 'unique' THEN count(row_count)
        ELSE coalesce(sum(row_count), 0)
    END::BIGINT AS violations,
    violations = 0 AS passed
FROM (
    SELECT model, column_name, unnest(tests) AS test_name
    FROM (
        VALUES
            ('stg_tickets', 'ticket_id', ['not_null', 'unique']),
            ('stg_agents', 'agent_id', ['not_null', 'unique']),
            ('stg_departments', 'department_id', ['not_null', 'unique']),
            ('fact_tickets', 'ticket_id', ['not_null', 'unique']),
            ('dim_calendar', 'calendar_date', ['not_null', 'unique']),
            ('fact_tickets', 'agent_id', ['relationships']),
            ('fact_tickets', 'department_id', ['relationships'])
    ) declared (model, column_name, tests)
)
LEFT JOIN schema_test_failures USING (model, column_name, test_name)
GROUP BY model, column_name, test_name
