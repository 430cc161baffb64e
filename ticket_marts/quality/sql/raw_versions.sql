-- Every raw row of every entity, with its key and its business columns as text.
SELECT
    'tickets' AS entity, ticket_id AS key_value, load_id, row_seq, source_file, ingestion_ts,
    [
        customer_id, department_id, agent_id, created_at::VARCHAR, first_response_at::VARCHAR,
        resolved_at::VARCHAR, priority, status, channel, issue_type
    ] AS content
FROM raw_tickets
UNION ALL
SELECT
    'agents', agent_id, load_id, row_seq, source_file, ingestion_ts,
    [agent_name, team_name, manager_name, location, active_flag::VARCHAR, hire_date::VARCHAR]
FROM raw_agents
UNION ALL
SELECT
    'departments', department_id, load_id, row_seq, source_file, ingestion_ts,
    [department_name, sla_hours::VARCHAR]
FROM raw_departments
UNION ALL
SELECT
    'calendar', calendar_date::VARCHAR, load_id, row_seq, source_file, ingestion_ts,
    [is_weekend::VARCHAR, is_holiday::VARCHAR, holiday_name]
FROM raw_calendar
UNION ALL
SELECT
    'surveys', survey_id, load_id, row_seq, source_file, ingestion_ts,
    [ticket_id, customer_rating::VARCHAR, feedback_sentiment, submitted_at::VARCHAR]
FROM raw_surveys
