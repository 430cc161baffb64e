WITH visits AS (
    SELECT
        ticket_id, department_id,
        lag(department_id) OVER (PARTITION BY ticket_id ORDER BY load_id, row_seq, nightly) AS origin
    FROM (
        SELECT *, false AS nightly FROM rerouted_tickets
        UNION ALL BY NAME SELECT *, true AS nightly FROM raw_tickets
    )
    WHERE ticket_id IS NOT NULL AND department_id IS NOT NULL
)
SELECT
    origin AS from_department_id, department_id AS to_department_id,
    count(*) AS transfers, count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT ticket_id) / (
        SELECT count(DISTINCT ticket_id) FROM visits seen WHERE seen.department_id = moves.origin
    ) AS transfer_rate
FROM visits moves
WHERE origin <> department_id
GROUP BY origin, department_id
