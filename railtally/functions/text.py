"""String cleaning and formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    format_number,
    format_string,
    lit,
    nvl2,
    regexp_replace,
    replace,
    when,
)

from railtally.functions.columns import ColumnOrName, column
from railtally.vocabulary import ALIGHTING, BOARDING, COMBINED_DIRECTION

# Every character with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Korean for "station", often appended to station names in source files.
STATION_SUFFIX = "역"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes ''."""
    return btrim(null_to_empty(text), lit(WHITESPACE))


def remove_spaces(text: ColumnOrName) -> Column:
    return replace(column(text), lit(" "))


def clean_station_name(raw_name: ColumnOrName) -> Column:
    """Remove spaces and the station suffix from a raw name. Two-character names keep a trailing '역'."""
    return regexp_replace(
        remove_spaces(trim_whitespace(raw_name)),
        rf"(?s)\A(.{{2,}}){STATION_SUFFIX}\z",
        "$1",
    )


def parse_direction(cell: Column) -> Column:
    """Parse the direction from a raw cell. Boarding takes precedence if the cell contains both."""
    return (
        when(cell.contains(BOARDING), BOARDING)
        .when(cell.contains(ALIGHTING), ALIGHTING)
        .otherwise(COMBINED_DIRECTION)
    )


def format_template(
    template: str, record: Column | None = None, /, **values: Column
) -> Column:
    """Render a `str.format` style template from columns.

    Each placeholder resolves to a keyword argument, falling back to a field of the `record` struct if given,
    or to a column otherwise. The format spec is ',' for thousands separators or a printf format without the
    percent sign, such as '02d' or '.1f'. Nulls are rendered as '-'.
    """
    parts = []
    for literal, field, spec, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field:
            value = (
                values[field]
                if field in values
                else col(field) if record is None else record[field]
            )
            parts.append(nvl2(value, _format_value(value, spec), lit("-")))
    return concat(*parts)


def _format_value(value: Column, spec: str | None) -> Column:
    if spec == ",":
        return format_number(value, 0)
    return format_string(f"%{spec}", value) if spec else value.cast("string")
