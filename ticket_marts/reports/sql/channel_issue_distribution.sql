-- uses: latest_tickets
SELECT *, tickets / (SELECT count(*) FROM latest_tickets) AS share
FROM (
    SELECT 'both' AS breakdown, channel, issue_type, count(*) AS tickets
    FROM latest_tickets GROUP BY channel, issue_type
    UNION ALL
    SELECT 'channel', channel, NULL, count(*) FROM latest_tickets GROUP BY channel
    UNION ALL
    SELECT 'issue_type', NULL, issue_type, count(*) FROM latest_tickets GROUP BY issue_type
)
