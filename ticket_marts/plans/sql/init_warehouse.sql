-- uses: raw_versions
SELECT
    layer, table_name, column_count,
    (SELECT count(*) FROM raw_versions WHERE entity = table_name) AS row_count
FROM (
    VALUES
        ('raw', 'tickets', 15), ('raw', 'agents', 11), ('raw', 'departments', 7),
        ('raw', 'calendar', 8), ('raw', 'surveys', 9),
        ('staging', 'tickets_clean', 15), ('staging', 'agents_clean', 9),
        ('staging', 'departments_clean', 5), ('staging', 'calendar_clean', 10),
        ('staging', 'surveys_clean', 7)
) layouts (layer, table_name, column_count)
