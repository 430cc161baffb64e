SELECT
    load_date,
    count(*) AS new_tickets,
    count(*) FILTER (lag_days > 1) AS late_tickets,
    count(*) FILTER (lag_days < 0) AS future_tickets,
    count(*) FILTER (lag_days IS NULL) AS undated_tickets,
    max(lag_days)::INT AS max_lag_days
FROM (
    SELECT ingestion_ts::DATE AS load_date, ingestion_ts::DATE - created_at::DATE AS lag_days
    FROM raw_tickets
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY load_id, row_seq) = 1
)
GROUP BY load_date
