SELECT
    load_id,
    count(*) AS row_count,
    count(*) FILTER (ticket_id IS NULL) AS null_ticket_ids,
    count(*) FILTER (first_response_at < created_at) AS bad_first_response_times,
    count(*) FILTER (resolved_at < created_at) AS bad_resolution_times,
    count(*) FILTER (a.agent_id IS NULL) AS tickets_with_missing_agents,
    count(*) FILTER (d.department_id IS NULL) AS tickets_with_missing_departments
FROM (SELECT DISTINCT * FROM raw_tickets) t
LEFT JOIN (SELECT DISTINCT agent_id FROM raw_agents) a ON a.agent_id = t.agent_id
LEFT JOIN (SELECT DISTINCT department_id FROM raw_departments) d
    ON d.department_id = t.department_id
GROUP BY load_id
