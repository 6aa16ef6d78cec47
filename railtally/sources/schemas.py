"""Schemas of all job input tables."""

WEATHER_MEASURES = {
    "temperature_2m_mean": "double",
    "temperature_2m_max": "double",
    "temperature_2m_min": "double",
    "precipitation_sum": "double",
    "rain_sum": "double",
    "weather_code": "bigint",
    "wind_speed_10m_max": "double",
    "wind_direction_10m_dominant": "double",
}

# Without these columns, rows can't be identified or would silently contribute nothing to totals.
REQUIRED_COLUMNS = {
    *[
        "line_id",
        "period",
        "row_no",
        "service_date",
        "station_id",
        "station_name",
        "holiday_date",
    ],
    *["direction", "hour_of_day", "riders", "total_count", "event_title", "start_date"],
    *["file_id", "file_name", "header_cells", "cells", "response_id", "body"],
}

NARRATIVE_SECTIONS = [
    "executive_summary",
    "key_findings",
    "station_analysis",
    "hourly_analysis",
    "weekday_analysis",
    "weather_event_context",
    "operational_notes",
    "limitations",
]

_MONTH_FIELDS = {"line_id": "bigint", "period": "string"}
_COUNT_FIELDS = {
    "ride_count": "bigint",
    "alight_count": "bigint",
    "total_count": "bigint",
}
_RESPONSE_FIELDS = {
    "response_id": "bigint",
    **_MONTH_FIELDS,
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

SCHEMAS = {
    # Reference data
    "rail_lines": {
        "line_id": "bigint",
        "line_name": "string",
        "city": "string",
        "latitude": "double",
        "longitude": "double",
        "portal_url": "string",
    },
    "stations": {
        "station_id": "bigint",
        "line_id": "bigint",
        "station_code": "string",
        "station_name": "string",
        "full_name": "string",
        "zone_name": "string",
        "line_order": "int",
    },
    "public_holidays": {"holiday_date": "date", "holiday_name": "string"},
    "weather_codes": {"weather_code": "bigint", "weather_name": "string"},
    # Raw deliveries
    "ridership_files": {
        "file_id": "bigint",
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "header_cells": "array<string>",
    },
    "ridership_rows": {
        "file_id": "bigint",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "weather_responses": _RESPONSE_FIELDS,
    "event_responses": _RESPONSE_FIELDS,
    # Normalized tables
    "hourly_counts": {
        "line_id": "bigint",
        "service_date": "date",
        "station_name": "string",
        "direction": "string",
        "hour_of_day": "int",
        "riders": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "weather_days": {
        **_MONTH_FIELDS,
        "row_no": "bigint",
        "weather_date": "date",
        **WEATHER_MEASURES,
    },
    "city_events": {
        **_MONTH_FIELDS,
        "row_no": "bigint",
        "event_id": "string",
        "event_title": "string",
        "start_date": "string",
        "end_date": "string",
        "place": "string",
        "department": "string",
        "category": "string",
        "detail_url": "string",
        "source_url": "string",
        "collected_at": "timestamp_ntz",
    },
    # Summaries that downstream jobs can reuse
    "daily_summary": {
        "line_id": "bigint",
        "service_date": "date",
        "period": "string",
        "ride_count": "bigint",
        "alight_count": "bigint",
        "unsplit_count": "bigint",
        "total_count": "bigint",
    },
    "station_summary": {
        **_MONTH_FIELDS,
        "station_name": "string",
        **_COUNT_FIELDS,
        "share_ratio": "double",
        "station_rank": "int",
        "zone_name": "string",
    },
    "hourly_summary": {
        **_MONTH_FIELDS,
        "hour_of_day": "int",
        **_COUNT_FIELDS,
        "share_ratio": "double",
    },
    "weekday_summary": {
        **_MONTH_FIELDS,
        "weekday": "int",
        "weekday_ko": "string",
        **_COUNT_FIELDS,
        "days_count": "bigint",
        "average_daily_count": "double",
    },
    "day_context": {
        "line_id": "bigint",
        "service_date": "date",
        "period": "string",
        "day_type": "string",
        "total_count": "bigint",
        "mean_count": "bigint",
        "deviation_percent": "double",
        "anomaly_type": "string",
        "weather_summary": "string",
        "precipitation_sum": "double",
        "matching_events": "string",
    },
    "weather_summary": {
        **_MONTH_FIELDS,
        "avg_temp": "double",
        "max_temp": "double",
        "min_temp": "double",
        "total_precipitation": "double",
        "precipitation_days": "bigint",
        "no_precipitation_days": "bigint",
        "heavy_rain_days": "bigint",
        "strong_wind_days": "bigint",
        "representative_weather": "string",
    },
}


def _nested_struct_type(table: str) -> str:
    """Return the struct type of a row nested in a document. Omits line_id and period, which are top-level fields."""
    fields = [
        f"{name}: {data_type}"
        for name, data_type in SCHEMAS[table].items()
        if name not in _MONTH_FIELDS
    ]
    return f"struct<{', '.join(fields)}>"


def _validation_struct_type(*count_fields: str) -> str:
    return f"struct<status: string, {', '.join(f'{name}: bigint' for name in count_fields)}, findings_digest: string>"


# Report documents (only the fields that downstream jobs read)
SCHEMAS["report_data"] = {
    **_MONTH_FIELDS,
    "period_ko": "string",
    "report_date": "date",
    "total_ridership": "bigint",
    "daily_average_ridership": "bigint",
    "weekday_average": "bigint",
    "weekend_average": "bigint",
    "top_stations": f"array<{_nested_struct_type('station_summary')}>",
    "bottom_stations": f"array<{_nested_struct_type('station_summary')}>",
    "morning_peak_hour": "int",
    "morning_peak_count": "bigint",
    "evening_peak_hour": "int",
    "evening_peak_count": "bigint",
    "weekday_data": f"array<{_nested_struct_type('weekday_summary')}>",
    "anomalies": f"array<{_nested_struct_type('day_context')}>",
}
SCHEMAS["external_context"] = {
    **_MONTH_FIELDS,
    "weather_summary": _nested_struct_type("weather_summary"),
    "ridership_validation": _validation_struct_type(
        "total_rows", "valid_rows", "invalid_rows", "error_count", "warning_count"
    ),
    "event_validation": _validation_struct_type(
        "total_events", "valid_events", "warning_events", "invalid_events"
    ),
    "weather_validation": _validation_struct_type(
        "total_days", "valid_days", "error_count"
    ),
}
# Supplied narratives may contain arbitrary JSON in any section, so they are validated after reading.
SCHEMAS["supplied_narratives"] = {
    **_MONTH_FIELDS,
    "digest": "string",
    **dict.fromkeys(NARRATIVE_SECTIONS, "variant"),
}


def get_column_names(table: str) -> list[str]:
    return list(SCHEMAS[table])


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
