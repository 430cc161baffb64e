SELECT
    spelling,
    coalesce(upper(lower(stripped)), 'UNKNOWN') AS category,
    coalesce(replace(upper(stripped), ' ', '_'), 'UNKNOWN') AS team
FROM (
    SELECT
        spelling,
        regexp_replace(
            spelling, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ) AS stripped
    FROM (
        SELECT priority AS spelling FROM raw_tickets
        UNION SELECT status FROM raw_tickets
        UNION SELECT feedback_sentiment FROM raw_surveys
        UNION SELECT team_name FROM raw_agents
    )
)
