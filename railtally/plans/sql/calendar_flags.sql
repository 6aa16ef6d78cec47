-- uses: daily_summary, day_types
SELECT line_id, service_date, total_count, (isodow(service_date) - 1)::INT AS weekday,
       '월화수목금토일'[isodow(service_date)] AS weekday_ko, day_type, day_type <> '평일' AS is_holiday_or_weekend,
       day(service_date) = 1 AS is_month_start, day(service_date + 1) = 1 AS is_month_end
FROM daily_summary JOIN day_types USING (service_date)
