-- uses: calendar_clean
SELECT
    calendar_date, day_of_week, month_num, year_num, is_weekend, is_holiday, holiday_name,
    business_day_flag
FROM calendar_clean
