-- uses: spellings
WITH lines AS (
    SELECT DISTINCT
        agent_id, agent_name, team, manager_name, location, active_flag, hire_date,
        [agent_name, team, manager_name, location, active_flag::VARCHAR, hire_date::VARCHAR]
            AS content,
        ingestion_ts, load_id, row_seq
    FROM raw_agents JOIN spellings ON team_name IS NOT DISTINCT FROM spelling
    WHERE agent_id IS NOT NULL
), starts AS (
    SELECT * FROM lines
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY agent_id ORDER BY load_id, row_seq)
)
SELECT
    agent_id, (row_number() OVER arrival)::INT AS version_no,
    agent_name, team AS team_name, manager_name, location, active_flag, hire_date,
    ingestion_ts AS valid_from, lead(ingestion_ts) OVER arrival AS valid_to,
    lead(load_id) OVER arrival IS NULL AS is_current
FROM starts
WINDOW arrival AS (PARTITION BY agent_id ORDER BY load_id, row_seq)
