-- uses: raw_versions, latest_surveys
SELECT *, raw_rows - superseded_rows - invalid_rows AS clean_rows
FROM (
    SELECT
        entity || '_clean' AS table_name,
        coalesce(sum(versions), 0)::BIGINT AS raw_rows,
        raw_rows - count(versions) AS superseded_rows,
        (
            SELECT count(*) FROM latest_surveys
            WHERE entity = 'surveys' AND (customer_rating BETWEEN 1 AND 5) IS NOT TRUE
        ) AS invalid_rows
    FROM (SELECT unnest(['tickets', 'agents', 'departments', 'calendar', 'surveys']) AS entity)
    LEFT JOIN (
        SELECT entity, count(*) AS versions FROM raw_versions GROUP BY entity, key_value
    ) USING (entity)
    GROUP BY entity
)
