-- uses: raw_versions
SELECT
    entity, key_value, count(*) AS row_count, count(DISTINCT load_id) AS loads,
    count(DISTINCT content) AS variants
FROM raw_versions
GROUP BY entity, key_value
HAVING count(*) > 1
