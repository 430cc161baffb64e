SELECT * FROM raw_surveys
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY load_id DESC, row_seq DESC) = 1
