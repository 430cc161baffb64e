-- uses: latest_tickets, dim_agents, spellings
SELECT
    ticket_id, t.agent_id,
    (
        SELECT team
        FROM raw_agents a JOIN spellings ON a.team_name IS NOT DISTINCT FROM spelling
        WHERE a.agent_id = t.agent_id AND a.ingestion_ts <= t.created_at
        ORDER BY a.load_id DESC, a.row_seq DESC
        LIMIT 1
    ) AS team_at_creation,
    d.team_name AS current_team
FROM latest_tickets t LEFT JOIN dim_agents d ON d.agent_id = t.agent_id
