SELECT DISTINCT service_date,
       CASE WHEN service_date IN (SELECT holiday_date FROM public_holidays) THEN '공휴일'
            WHEN isodow(service_date) >= 6 THEN '주말'
            ELSE '평일' END AS day_type
FROM hourly_counts
