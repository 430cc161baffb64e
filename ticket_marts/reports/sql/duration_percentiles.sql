-- uses: tickets_clean
SELECT
    department_id, priority, measure, tickets,
    sorted[(50 * tickets + 99) // 100] AS p50_minutes,
    sorted[(90 * tickets + 99) // 100] AS p90_minutes,
    sorted[(99 * tickets + 99) // 100] AS p99_minutes
FROM (
    SELECT
        department_id, priority, measure, count(*) AS tickets,
        list(minutes ORDER BY minutes) AS sorted
    FROM (
        SELECT *, 'first_response' AS measure, first_response_minutes AS minutes FROM tickets_clean
        UNION ALL SELECT *, 'resolution', resolution_minutes FROM tickets_clean
    )
    WHERE minutes IS NOT NULL
    GROUP BY department_id, priority, measure
)
