"""Calendar, weather and event features for each line and day, independent of ridership counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, exp, least, lit

from railtally.functions.columns import named
from railtally.functions.dates import WEEKDAY_NAMES
from railtally.functions.text import trim_whitespace
from railtally.operators.calendar import with_day_type
from railtally.operators.events import explode_event_days
from railtally.operators.weather import get_daily_readings
from railtally.operators.weather_quality import if_plausible
from railtally.vocabulary import (
    FESTIVAL,
    HEAVY_RAIN_MM,
    HOLIDAY,
    LINE_DAY_KEYS,
    STRONG_WIND,
)

# The event categories that draw crowds: festivals, shows and sports.
CROWD_CATEGORIES = {"festival": FESTIVAL, "show": "공연", "sport": "체육"}

CALENDAR_FEATURES = [
    "holiday",
    *(f"weekday_{weekday}" for weekday in range(1, len(WEEKDAY_NAMES))),
]
WEATHER_FEATURES = ["rain", "wetness", "strong_wind"]
FEATURES = [*CALENDAR_FEATURES, *WEATHER_FEATURES, *CROWD_CATEGORIES]


def with_condition_features(
    line_days: DataFrame, holidays: DataFrame, weather: DataFrame, events: DataFrame
) -> DataFrame:
    """Add day_type and the `FEATURES` columns, each between 0 and 1, to line days.

    Missing or implausible weather is treated as dry and calm. Precipitation is encoded as two
    saturating features, so an extreme outlier has no more influence than a storm.
    """
    event_flags = {
        name: bool_or(trim_whitespace("category") == category)
        for name, category in CROWD_CATEGORIES.items()
    }
    daily_events = (
        explode_event_days(events).groupBy(*LINE_DAY_KEYS).agg(*named(event_flags))
    )

    is_holiday = col("day_type") == HOLIDAY
    scaled_rain = coalesce(if_plausible("precipitation_sum"), lit(0.0)) / HEAVY_RAIN_MM
    feature_exprs = [
        is_holiday,
        *[
            ~is_holiday & (F.weekday("service_date") == weekday)
            for weekday in range(1, len(WEEKDAY_NAMES))
        ],
        least(scaled_rain / 2, lit(1.0)),
        1 - exp(-2 * scaled_rain),
        col("wind_speed_10m_max") >= STRONG_WIND,
        *map(col, CROWD_CATEGORIES),
    ]
    features = [
        coalesce(expr.cast("double"), lit(0.0)).alias(name)
        for name, expr in zip(FEATURES, feature_exprs)
    ]
    joined = (
        with_day_type(line_days, holidays)
        .join(get_daily_readings(weather), LINE_DAY_KEYS, "left")
        .join(daily_events, LINE_DAY_KEYS, "left")
    )
    return joined.select(*line_days.columns, "day_type", *features)
