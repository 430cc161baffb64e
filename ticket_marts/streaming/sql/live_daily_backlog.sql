-- uses: fct_support_daily
SELECT support_date, tickets_created, tickets_resolved, open_backlog
FROM fct_support_daily
WHERE support_date IS NOT NULL
