"""Labels, thresholds and keys shared by all tables and reports."""

# Count directions: boarding, alighting, and both combined.
BOARDING = "승차"
ALIGHTING = "하차"
COMBINED_DIRECTION = "합계"

# Day types: working day, weekend, public holiday.
WORKING_DAY = "평일"
WEEKEND = "주말"
HOLIDAY = "공휴일"

# Anomaly types of a day relative to its baseline: surge, drop, normal.
SURGE = "급증"
DROP = "급감"
NORMAL = "정상"

# Event labels: no active events, the default for uncategorized events, and the festival category.
NO_EVENTS = "진행 행사 없음"
OTHER_CATEGORY = "기타"
FESTIVAL = "축제"

# Overall statuses of a data quality report.
PASS = "PASS"
WARNING = "WARNING"
FAIL = "FAIL"

# Percentage deviation from the baseline at which a day is classified as a surge or a drop.
ANOMALY_PERCENT = 15

# Minimum precipitation (mm) for wet, rainy and heavy-rain days, and minimum speed (m/s) for strong wind.
WET_MM = 0.1
RAINY_MM = 5.0
HEAVY_RAIN_MM = 30.0
STRONG_WIND = 8.0

# Inclusive hour ranges of the morning and evening commutes.
MORNING_HOURS = (7, 9)
EVENING_HOURS = (17, 19)
HOURS_PER_DAY = 24

# Store partition for rows without a parseable date.
UNDATED = "undated"

# Key columns for each table grain. A "month" always means one period of one line.
MONTH_KEYS = ["line_id", "period"]
LINE_DAY_KEYS = ["line_id", "service_date"]
STATION_KEYS = ["line_id", "station_name"]
STATION_DAY_KEYS = ["line_id", "station_name", "service_date"]
