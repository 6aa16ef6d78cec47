"""Small helpers for composing column expressions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    collect_list,
    get,
    inline,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if several conditional branches reference it."""
    return transform(array(value), lambda x: func(x))[0]


def with_computed_columns(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it. It
    can't do that with the output of a generator.
    """
    return df.select("*", inline(array(record(**expressions))))


def record(**fields: Column | str | int) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def named(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def label_at_index(labels: Sequence[str], index: Column) -> Column:
    """Return the label at a zero-based index, or null if the index is out of bounds."""
    return get(lit(list(labels)), index.cast("int"))


def present(*values: Column) -> Column:
    """Return an array of the non-null values, preserving their order."""
    return array_compact(array(*values))


def collect_sorted_list(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`, optionally filtered by `where`."""
    sort_keys = [
        column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    entry = struct(*sort_keys, column(value).alias("value"))
    return sort_array(collect_list(entry if where is None else when(where, entry)))[
        "value"
    ]


def content_digest(*cols: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate a group of distinct rows into an order-independent checksum of 16 hex digits."""
    row_hash = xxhash64(*cols)
    return lower(
        lpad(
            F.hex(
                zeroifnull(
                    bit_xor(row_hash if where is None else when(where, row_hash))
                )
            ),
            16,
            "0",
        )
    )
