-- uses: raw_versions
SELECT
    entity, load_id, source_file, ingestion_ts, count(*) AS row_count,
    count(DISTINCT row_seq) AS distinct_rows
FROM raw_versions
GROUP BY ALL
