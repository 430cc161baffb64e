-- uses: tickets_clean
SELECT
    ticket_id, t.department_id, coalesce(d.sla_hours, 0) AS target_at_creation,
    CASE
        WHEN resolved_at < created_at THEN 0
        WHEN coalesce(resolved_at, TIMESTAMP '2025-04-01')
            > created_at + to_hours(target_at_creation) THEN 1
        ELSE 0
    END AS breached_at_creation,
    sla_target_hours, sla_breached_flag
FROM tickets_clean t
LEFT JOIN raw_departments d ON t.department_id IS NOT DISTINCT FROM d.department_id
QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY
        CASE WHEN d.ingestion_ts <= created_at THEN [d.load_id, d.row_seq] END DESC NULLS LAST,
        d.load_id, d.row_seq
) = 1
