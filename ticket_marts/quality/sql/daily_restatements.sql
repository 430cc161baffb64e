-- uses: fct_support_daily
WITH old_departments AS (
    SELECT * FROM raw_departments WHERE ingestion_ts < TIMESTAMP '2025-03-25 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY load_id DESC, row_seq DESC) = 1
), old_tickets AS (
    SELECT * FROM raw_tickets WHERE ingestion_ts < TIMESTAMP '2025-03-25 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY load_id DESC, row_seq DESC) = 1
), old_fact AS (
    SELECT
        ticket_id, created_at::DATE AS created, resolved_at::DATE AS resolved,
        (resolved_at IS NULL OR resolved_at >= created_at)
            AND coalesce(resolved_at, TIMESTAMP '2025-03-25')
                > created_at + to_hours(coalesce(sla_hours, 0)) AS breached
    FROM old_tickets t
    LEFT JOIN old_departments d ON t.department_id IS NOT DISTINCT FROM d.department_id
), compared AS (
    SELECT
        support_date,
        tickets_created - (
            SELECT count(ticket_id) FROM old_fact WHERE created = support_date
        ) AS created_change,
        tickets_resolved - (
            SELECT count(ticket_id) FROM old_fact WHERE resolved = support_date
        ) AS resolved_change,
        open_backlog - (
            SELECT count(ticket_id) FROM old_fact
            WHERE created <= support_date AND (resolved IS NULL OR resolved > support_date)
        ) AS backlog_change,
        sla_breach_count - (
            SELECT count(*) FROM old_fact WHERE created = support_date AND breached
        ) AS breach_change
    FROM fct_support_daily
    WHERE support_date < DATE '2025-03-25'
)
SELECT * FROM compared
WHERE created_change <> 0 OR resolved_change <> 0 OR backlog_change <> 0 OR breach_change <> 0
