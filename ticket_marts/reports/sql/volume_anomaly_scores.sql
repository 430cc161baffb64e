-- uses: latest_tickets
WITH daily AS (
    SELECT department_id, created_at::DATE AS created_date, count(*) AS tickets
    FROM latest_tickets
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.department_id, d.created_date, d.tickets,
    avg(coalesce(b.tickets, 0)) AS baseline_mean,
    stddev_pop(coalesce(b.tickets, 0)) AS baseline_stddev,
    (d.tickets - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily) d
LEFT JOIN daily b
    ON b.department_id IS NOT DISTINCT FROM d.department_id
    AND b.created_date = d.created_date - back
GROUP BY d.department_id, d.created_date, d.tickets
