-- uses: raw_versions
SELECT
    load_id,
    count(*) FILTER (earlier IS NULL) AS new_tickets,
    count(*) FILTER (earlier IS NOT NULL AND content IS DISTINCT FROM earlier) AS changed_tickets,
    count(*) FILTER (content IS NOT DISTINCT FROM earlier) AS unchanged_tickets,
    sum(copies - 1)::BIGINT AS surplus_rows
FROM (
    SELECT *, lag(content) OVER (PARTITION BY key_value ORDER BY load_id) AS earlier
    FROM (
        SELECT key_value, load_id, arg_max(content, row_seq) AS content, count(*) AS copies
        FROM raw_versions
        WHERE entity = 'tickets' AND key_value IS NOT NULL
        GROUP BY key_value, load_id
    )
)
GROUP BY load_id
