-- uses: ticket_steps
SELECT
    status_before AS from_status, status AS to_status, count(*) AS transitions,
    count(DISTINCT ticket_id) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY status_before) AS share
FROM ticket_steps
WHERE status <> status_before
GROUP BY status_before, status
