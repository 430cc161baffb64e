-- uses: spellings
SELECT
    agent_id, agent_name, team AS team_name, manager_name, location, active_flag, hire_date,
    ingestion_ts, source_file
FROM raw_agents JOIN spellings ON team_name IS NOT DISTINCT FROM spelling
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY load_id DESC, row_seq DESC) = 1
