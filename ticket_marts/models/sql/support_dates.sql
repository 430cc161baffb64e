SELECT DISTINCT calendar_date AS support_date FROM raw_calendar WHERE calendar_date IS NOT NULL
