-- uses: latest_tickets
WITH spans AS (
    SELECT agent_id, created_at AS since, coalesce(resolved_at, 'infinity') AS until
    FROM latest_tickets
    WHERE agent_id IS NOT NULL AND until > since
), levels AS (
    SELECT
        agent_id, since,
        (
            SELECT count(*) FROM spans o
            WHERE o.agent_id = s.agent_id AND o.since <= s.since AND o.until > s.since
        ) AS open
    FROM spans s
)
SELECT
    agent_id, count(*) AS tickets, max(open) AS peak_open,
    first(since ORDER BY open DESC, since) AS peak_at
FROM levels
GROUP BY agent_id
