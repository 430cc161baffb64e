SELECT
    department_id, department_name, coalesce(sla_hours, 0) AS sla_hours, ingestion_ts, source_file
FROM raw_departments
QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY load_id DESC, row_seq DESC) = 1
