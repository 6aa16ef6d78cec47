"""Labels and descriptions for weather readings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, floor, lit, pmod, when

from railtally.functions.columns import ColumnOrName, column, label_at_index
from railtally.functions.text import format_template
from railtally.vocabulary import HEAVY_RAIN_MM, RAINY_MM, STRONG_WIND, WET_MM

# Wind labels by compass octant, clockwise from north, and the fallback for an unknown direction.
OCTANTS = ("북풍", "북동풍", "동풍", "남동풍", "남풍", "남서풍", "서풍", "북서풍")
UNKNOWN_OCTANT = "풍향 불명"

# Weather description fragments: missing code, unmapped code, rain note and wind note.
UNKNOWN_CONDITION = "알 수 없음"
UNLISTED_CONDITION_TEMPLATE = "알 수 없음(코드:{code})"
RAIN_NOTE_TEMPLATE = "(강수량:{rain:.1f}mm)"
WIND_NOTE_TEMPLATE = "(강풍:{wind:.1f}m/s)"


def wind_octant(degrees: ColumnOrName) -> Column:
    """Map a direction in degrees (modulo 360) to its compass octant. Lower bounds are inclusive."""
    sector_width = 360 / len(OCTANTS)
    sector = floor((pmod(degrees, lit(360.0)) + sector_width / 2) / sector_width)
    return coalesce(label_at_index(OCTANTS, sector % len(OCTANTS)), lit(UNKNOWN_OCTANT))


def condition_name(code: ColumnOrName, lookup_name: ColumnOrName) -> Column:
    """Return the name for a weather code, with fallbacks for unmapped and missing codes."""
    code = column(code)
    fallback = when(code.isNull(), UNKNOWN_CONDITION).otherwise(
        format_template(UNLISTED_CONDITION_TEMPLATE, code=code)
    )
    return coalesce(lookup_name, fallback)


def weather_description(
    condition: Column, rain_mm: Column, wind_speed: Column
) -> Column:
    """Format the condition, appending rainfall on wet days and wind speed when the wind is strong."""
    return concat_ws(
        "",
        condition,
        when(rain_mm >= WET_MM, format_template(RAIN_NOTE_TEMPLATE, rain=rain_mm)),
        when(
            wind_speed >= STRONG_WIND,
            format_template(WIND_NOTE_TEMPLATE, wind=wind_speed),
        ),
    )


def rain_band(rain_mm: Column) -> Column:
    return (
        when(rain_mm >= HEAVY_RAIN_MM, "heavy")
        .when(rain_mm >= RAINY_MM, "rain")
        .when(rain_mm >= WET_MM, "light")
        .when(rain_mm >= 0, "dry")
        .otherwise("unknown")
    )
