"""Casting and validation of stored CSV cells against their declared types."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, trim, when

from railtally.functions.numbers import NUMBER_PATTERN

# Required format per type. A plain cast would also accept '1f' and 'NaN' as numbers, and '2024' as a date.
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TYPE_PATTERNS = {
    "double": NUMBER_PATTERN,
    "date": rf"{_DATE_PATTERN}\z",
    "timestamp_ntz": _DATE_PATTERN,
}


def try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, or return null if invalid. Surrounding spaces are ignored except for strings."""
    if data_type in TYPE_PATTERNS:
        cell = when(trim(cell).rlike(TYPE_PATTERNS[data_type]), cell)
    return cell.try_cast(data_type)


def first_invalid_column(
    cells: Mapping[str, Column], column_types: Mapping[str, str]
) -> Column:
    """Return the name of the first non-empty column that fails its cast, or null if all are valid."""
    invalid_names = [
        when((cell != "") & try_cast_cell(cell, column_types[name]).isNull(), name)
        for name, cell in cells.items()
        if column_types[name] != "string"
    ]
    return coalesce(*invalid_names, lit(None).cast("string"))
