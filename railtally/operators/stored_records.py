"""Validate stored CSV records from their text alone, each against the header of its source file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    regexp_substr,
    size,
    when,
)

from railtally.functions.cells import first_invalid_column, try_cast_cell
from railtally.functions.columns import record, with_computed_columns
from railtally.functions.dates import parse_period
from railtally.functions.text import format_template
from railtally.operators import csv_records
from railtally.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from railtally.sources.scratch import staged
from railtally.vocabulary import MONTH_KEYS, UNDATED

LOADED = "loaded"

QUARANTINE_COLUMNS = [
    "table",
    *MONTH_KEYS,
    "source_file",
    "record_no",
    "outcome",
    "bad_column",
    "reason",
    "text",
]


def attach_headers(records: DataFrame) -> DataFrame:
    """Return the data rows from `parse_raw_records` with their file's header_cells and a 1-based record_no."""
    data_rows = (
        records.where("row_no > 1")
        .withColumn("record_no", col("row_no") - 1)
        .drop("row_no")
    )
    return data_rows.join(
        staged(csv_records.headers(records)), "path"
    ).withColumnRenamed("path", "source_file")


def judged(records: DataFrame, table: str) -> DataFrame:
    """Validate rows from `attach_headers`, returning the table's typed columns and the `QUARANTINE_COLUMNS`.

    The first matching outcome applies: 'bad_encoding'; 'cut_off' (the file ends inside a quoted field);
    'wrong_width'; 'bad_value' (a non-empty cell fails its type cast); 'missing_column' (a required column is
    absent); 'no_month' (no line_id or no valid period); otherwise 'loaded'. Plausibility is not checked.
    Empty cells become null. Partition directories line_id=<n> and period=<yyyy-MM> supply those columns if absent.
    """
    schema = SCHEMAS[table]
    df = with_computed_columns(
        records, {"named": record(**{name: _cell_value(name) for name in schema})}
    )
    cells = {name: col("named")[name] for name in schema}
    typed_cols = {
        name: try_cast_cell(cells[name], data_type)
        for name, data_type in schema.items()
    }
    missing_cols = [
        when((_header_position(name) == 0) & cells[name].isNull(), name)
        for name in schema
        if name in REQUIRED_COLUMNS
    ]
    df = df.withColumns(
        {
            "misfit": first_invalid_column(cells, schema),
            "lacking": coalesce(*missing_cols),
            **typed_cols,
        }
    )

    cell_counts = {"found": size("cells"), "wanted": size("header_cells")}
    has_invalid_keys = col("line_id").isNull() | parse_period("period").isNull()
    validation_result = coalesce(
        _outcome_when("bad_encoding", col("error").isNotNull(), col("error")),
        _outcome_when("cut_off", col("cut_off"), lit("The file ends inside quotes")),
        _outcome_when(
            "wrong_width",
            cell_counts["found"] != cell_counts["wanted"],
            format_template("{found} cells, not {wanted}", **cell_counts),
        ),
        _outcome_when(
            "bad_value",
            col("misfit").isNotNull(),
            format_template("{misfit} doesn't fit its type"),
            "misfit",
        ),
        _outcome_when(
            "missing_column",
            col("lacking").isNotNull(),
            format_template("The header lacks {lacking}"),
            "lacking",
        ),
        _outcome_when(
            "no_month",
            has_invalid_keys,
            lit("The record names no line or no real period"),
        ),
        _outcome_when(LOADED, lit(True), lit(None)),
    )
    df = with_computed_columns(df, {"verdict": validation_result})
    return df.select(
        lit(table).alias("table"),
        *schema,
        "source_file",
        "record_no",
        "verdict.*",
        "text",
    )


def loaded(records: DataFrame, table: str) -> DataFrame:
    """Return the valid records from `judged`, with the table's columns plus source_file and record_no."""
    return records.where(col("outcome") == LOADED).select(
        *SCHEMAS[table], "source_file", "record_no"
    )


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records from `judged`. Cells may be misaligned, so partition values take precedence."""
    return _with_partition_month(records.where(col("outcome") != LOADED)).select(
        *QUARANTINE_COLUMNS
    )


def get_record_months(records: DataFrame) -> DataFrame:
    """Return each `judged` record's month keys where known: from its cells if valid, else from its partition path."""
    is_valid = col("outcome") == LOADED
    month_cols = [
        when(is_valid, col(name)).otherwise(value).alias(name)
        for name, value in _partition_month_columns().items()
    ]
    return records.select(*month_cols).dropna()


def unreadable(errors: DataFrame) -> DataFrame:
    """Return the `QUARANTINE_COLUMNS` for each distinct (table, path, error) of an unreadable file."""
    null_col_types = {
        "line_id": "long",
        "period": "string",
        "record_no": "long",
        "bad_column": "string",
        "text": "string",
    }
    files = errors.selectExpr(
        "table", "path AS source_file", "'unreadable' AS outcome", "error AS reason"
    ).distinct()
    files = files.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in null_col_types.items()}
    )
    return _with_partition_month(files).select(*QUARANTINE_COLUMNS)


def _with_partition_month(df: DataFrame) -> DataFrame:
    line_id, period = _partition_month_columns().values()
    period = coalesce(period, parse_period("period"), lit(UNDATED))
    return df.withColumns({"line_id": coalesce(line_id, "line_id"), "period": period})


def _partition_month_columns() -> dict[str, Column]:
    return {
        "line_id": _partition_value("line_id").try_cast("long"),
        "period": parse_period(_partition_value("period")),
    }


def _partition_value(name: str) -> Column:
    return regexp_substr("source_file", lit(f"(?<=/{name}=)[^/]+(?=/)"))


def _header_position(name: str) -> Column:
    return array_position("header_cells", name)


def _cell_value(name: str) -> Column:
    raw_value = nullif(get("cells", (_header_position(name) - 1).cast("int")), lit(""))
    return (
        when(_header_position(name) == 0, _partition_value(name)).otherwise(raw_value)
        if name in MONTH_KEYS
        else raw_value
    )


def _outcome_when(
    outcome: str, condition: Column, reason: Column, column: str | None = None
) -> Column:
    bad_column = col(column) if column else lit(None).cast("string")
    return when(
        condition,
        record(outcome=outcome, bad_column=bad_column, reason=reason.cast("string")),
    )
