"""Count parsing, and arithmetic whose results are unaffected by floating-point error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    rpad,
    signum,
    try_divide,
    when,
)

from railtally.functions.columns import ColumnOrName, column
from railtally.functions.text import null_to_empty, trim_whitespace

# ASCII decimal notation. The capture groups are the integer digits, the fractional digits and the exponent.
NUMBER_PATTERN = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
NEGATIVE_NUMBER_PATTERN = r"\A(?=-[0.]*+[1-9])" + NUMBER_PATTERN
PLAIN_COUNT_PATTERN = r"\A[0-9]{1,18}\z"
BIGINT_DIGITS = 19

# For numerators below this magnitude, double division is precise enough to round to the correct integer.
DOUBLE_SAFE_LIMIT = 2**52


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal wide enough that products of counts can't overflow."""
    return column(value).cast("decimal(38,0)")


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return call_function("div", column(numerator), column(denominator))


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def divide_and_round(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 0
) -> Column:
    """Divide two integers exactly and round half to even. Return 0 unless the denominator is positive.

    The result is a bigint if `decimals` is 0, and a double otherwise.
    """
    scaled_quotient = _divide_half_even(
        to_wide_decimal(numerator) * 10**decimals,
        to_wide_decimal(denominator),
        "double" if decimals else "long",
    )
    return scaled_quotient / 10**decimals if decimals else scaled_quotient


def percentage(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return `part` as a percentage of `total`, rounded as in `divide_and_round`."""
    return (
        _divide_half_even(
            to_wide_decimal(part) * 10 ** (decimals + 2),
            to_wide_decimal(total),
            "double",
        )
        / 10**decimals
    )


def sum_where(condition: Column, value: ColumnOrName = "riders") -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, column(value)).otherwise(0))


def is_negative_number(cell: Column) -> Column:
    return cell.contains("-") & trim_whitespace(cell).rlike(NEGATIVE_NUMBER_PATTERN)


def with_parsed_count(df: DataFrame, cell: ColumnOrName) -> DataFrame:
    """Parse a raw count, adding the parse status as `outcome` and the value as `riders`.

    Thousands separators and surrounding whitespace are ignored. The outcome is 'whole', 'truncated'
    (the fractional part was dropped), or one of 'blank', 'unreadable' and 'negative', which all yield 0.

    Nearly all cells are plain digits and take a fast path, where every step after the first short-circuits
    on null. Other numbers are decomposed with string operations into 0.<digits> * 10^<point_position>,
    which is exact for any length and exponent.
    """
    text, non_plain_text, digits, point_position, parsed_count = map(
        col, ["_text", "_odd", "_digits", "_point", "_whole"]
    )
    integer_digits, fraction_digits, exponent = (
        regexp_extract(non_plain_text, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    shift = when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    integer_part = (
        when(non_plain_text.isNull(), text.cast("long"))
        .when(
            (digits == "") | (point_position <= 0) | non_plain_text.startswith("-"), 0
        )
        .when(
            point_position <= BIGINT_DIGITS,
            rpad(digits, point_position.cast("int"), "0").try_cast("long"),
        )
    )
    outcome = (
        when(non_plain_text == "", "blank")
        .when(
            ~non_plain_text.rlike(NUMBER_PATTERN) | parsed_count.isNull(), "unreadable"
        )
        .when(non_plain_text.rlike(NEGATIVE_NUMBER_PATTERN), "negative")
        .when(
            length(btrim(digits, lit("0"))) > greatest(point_position, lit(0)),
            "truncated",
        )
        .otherwise("whole")
    )
    return (
        df.withColumn("_text", replace(null_to_empty(cell), lit(",")))
        .withColumn(
            "_odd", when(~text.rlike(PLAIN_COUNT_PATTERN), trim_whitespace(text))
        )
        .withColumn(
            "_digits",
            regexp_replace(concat(integer_digits, fraction_digits), r"\A0+", ""),
        )
        .withColumn("_point", length(digits) - length(fraction_digits) + shift)
        .withColumn("_whole", integer_part)
        .select(
            *df.columns,
            outcome.alias("outcome"),
            coalesce(parsed_count, lit(0)).alias("riders")
        )
    )


def _divide_half_even(numerator: Column, denominator: Column, data_type: str) -> Column:
    """Divide and round half to even. Large quotients stay decimal until the final cast, as scaling may overflow a bigint."""
    biased_numerator = F.abs(numerator) * 2 + denominator
    tie_rounded_to_odd = biased_numerator % (denominator * 4) == denominator * 2
    magnitude = (biased_numerator - biased_numerator % (denominator * 2)) / (
        denominator * 2
    ) - tie_rounded_to_odd.cast("int")
    fast_path = (
        rint(numerator.cast("double") / denominator.cast("double"))
        .cast("long")
        .cast(data_type)
    )
    rounded = when(F.abs(numerator) < DOUBLE_SAFE_LIMIT, fast_path).otherwise(
        (magnitude * signum(numerator).cast("int")).cast(data_type)
    )
    return when(denominator > 0, rounded).otherwise(0)
