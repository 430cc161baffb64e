SELECT
    calendar_date,
    isodow(calendar_date) >= 6 AS is_weekend,
    holiday_date IS NOT NULL AS is_holiday,
    holiday_name
FROM (SELECT DATE '2025-03-31' - back::INT AS calendar_date FROM range(121) steps (back))
LEFT JOIN holidays ON holiday_date = calendar_date
