-- uses: spellings
SELECT
    *,
    row_number() OVER arrival AS step,
    count(*) OVER (PARTITION BY ticket_id) AS steps,
    lag(status) OVER arrival AS status_before,
    lag(agent_id) OVER arrival AS agent_before,
    lag(resolved_at) OVER arrival AS resolved_before
FROM (
    SELECT DISTINCT
        ticket_id, department_id, agent_id, resolved_at, category AS status,
        ingestion_ts, load_id, row_seq
    FROM raw_tickets JOIN spellings ON status IS NOT DISTINCT FROM spelling
    WHERE ticket_id IS NOT NULL
)
WINDOW arrival AS (PARTITION BY ticket_id ORDER BY load_id, row_seq)
