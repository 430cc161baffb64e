SELECT
    calendar_date, is_weekend, is_holiday, holiday_name,
    dayname(calendar_date) AS day_of_week,
    month(calendar_date)::INT AS month_num,
    year(calendar_date)::INT AS year_num,
    is_weekend IS NOT TRUE AND is_holiday IS NOT TRUE AS business_day_flag,
    ingestion_ts, source_file
FROM raw_calendar
QUALIFY row_number() OVER (PARTITION BY calendar_date ORDER BY load_id DESC, row_seq DESC) = 1
