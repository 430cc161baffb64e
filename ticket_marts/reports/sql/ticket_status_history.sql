-- uses: ticket_steps
SELECT
    ticket_id, (row_number() OVER arrival)::INT AS period_no, status,
    ingestion_ts AS valid_from, lead(ingestion_ts) OVER arrival AS valid_to,
    coalesce(lead(step) OVER arrival, steps + 1) - step AS versions
FROM ticket_steps
WHERE status IS DISTINCT FROM status_before
WINDOW arrival AS (PARTITION BY ticket_id ORDER BY step)
