"""Parsing of numbered CSV records from the lines of files with different headers.

Spark's CSV source applies one header to all files, doesn't number records, and reads a file with
multiline cells in a single task. A large network's file is too big for that, so files are read as
text lines, which can be split across any number of tasks, and reassembled into records here.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from railtally.operators.groups import (
    SLICE_COLUMN,
    slice_by_row_number,
    with_exclusive_prefix_sums,
)
from railtally.sources.scratch import checkpointed, staged

BLOCK_KEYS = ["path", "block"]

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# A quote starts a quoted cell only as the cell's first character; anywhere else it is a literal.
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{CELL_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z'


def parse_raw_records(lines: DataFrame, with_text: bool = False) -> DataFrame:
    """Parse the output of `read_lines` into path, row_no, cells and cut_off per record. The header is row 1.

    Empty lines outside quotes are skipped. cut_off is true if the file ends inside one of the record's
    quoted cells. `with_text` also returns the record's raw text and any error from its lines.
    """
    numbered_lines = slice_by_row_number(
        _with_row_no(lines.where("text IS NOT NULL")), "row_no"
    ).repartition("path", SLICE_COLUMN)
    text = expr("listagg(text, '\n') WITHIN GROUP (ORDER BY block, line_no)")
    records = numbered_lines.groupBy("path", SLICE_COLUMN, "row_no").agg(
        text.alias("text"), F.max("error").alias("error")
    )
    is_truncated = col("text").contains('"') & col("text").rlike(UNCLOSED_QUOTE_PATTERN)
    cells = _split_cells(col("text"))
    extra_columns = ["text", "error"] if with_text else []
    return checkpointed(
        records.select(
            "path",
            "row_no",
            cells.alias("cells"),
            is_truncated.alias("cut_off"),
            *extra_columns,
        )
    )


def headers(records: DataFrame) -> DataFrame:
    return records.where("row_no = 1").select(
        "path", col("cells").alias("header_cells")
    )


def extract_data_records(records: DataFrame) -> DataFrame:
    """Return the non-blank data records, truncated or padded to the header's width and numbered by record_no."""
    widths = staged(
        headers(records).select("path", size("header_cells").alias("width"))
    )
    padding = array_repeat(lit(""), col("width") - size("cells"))
    data_records = (
        records.where("row_no > 1")
        .join(widths, "path")
        .withColumn("cells", concat(F.slice("cells", 1, "width"), padding))
        .where(array_max("cells") != "")
    )
    numbered = with_exclusive_prefix_sums(
        slice_by_row_number(data_records, "row_no"),
        ["path"],
        ["row_no"],
        {"earlier": lit(1)},
    )
    return numbered.select(
        "path", "row_no", (col("earlier") + 1).alias("record_no"), "cells"
    )


def _with_row_no(lines: DataFrame) -> DataFrame:
    """Add the row_no of each line's record. A line starts a record unless it is empty or continues a quoted cell.

    Whether a block starts inside quotes isn't known up front, so both cases are computed. A scan over the
    file's few block summaries then resolves each block's initial state and the number of preceding records.
    """
    has_quote = col("text").contains('"')
    is_non_empty = ~col("text").isin("", "\r")
    lines = lines.withColumns(
        {
            "open_if_closed": has_quote & col("text").rlike(UNCLOSED_QUOTE_PATTERN),
            "open_if_open": ~has_quote
            | concat(lit('"'), "text").rlike(UNCLOSED_QUOTE_PATTERN),
        }
    )
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("line_no")
    lines = _with_quote_state(lines, block_window)

    def is_open_after_line(state_column: str) -> Column:
        return when(col(state_column), col("open_if_open")).otherwise(
            col("open_if_closed")
        )

    blocks = lines.groupBy(*BLOCK_KEYS).agg(
        max_by(is_open_after_line("from_closed"), "line_no").alias("open_if_closed"),
        max_by(is_open_after_line("from_open"), "line_no").alias("open_if_open"),
        count_if(is_non_empty & ~col("from_closed")).alias("records_if_closed"),
        count_if(is_non_empty & ~col("from_open")).alias("records_if_open"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    record_count = when(col("from_closed"), col("records_if_open")).otherwise(
        col("records_if_closed")
    )
    block_states = _with_quote_state(blocks, file_window).select(
        *BLOCK_KEYS,
        col("from_closed").alias("begins_open"),
        (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
    )

    is_continuation = when(col("begins_open"), col("from_open")).otherwise(
        col("from_closed")
    )
    row_no = col("earlier") + count_if(is_non_empty & ~is_continuation).over(
        block_window
    )
    numbered = lines.join(block_states, BLOCK_KEYS).withColumn("row_no", row_no)
    return numbered.where(is_non_empty | is_continuation).select(
        "path", "block", "line_no", "text", "error", "row_no"
    )


def _with_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether a quote is open before each transition, starting outside (from_closed) or inside (from_open) quotes.

    A transition preserves the state, toggles it, or resets it to a fixed value. The state is therefore
    the parity of the toggles since the last reset.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_reset = col("open_if_closed") == col("open_if_open")
    is_toggled = (col("flips") - coalesce("settled_at", lit(0))) % 2 == 1
    return (
        transitions.withColumn(
            "flips", count_if("open_if_closed").over(preceding_window)
        )
        .withColumn(
            "settled_at", F.max(when(is_reset, col("flips"))).over(preceding_window)
        )
        .withColumns(
            {
                "from_closed": is_toggled,
                "from_open": is_toggled == col("settled_at").isNotNull(),
            }
        )
    )


def _split_cells(text: Column) -> Column:
    def unquote(cell: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(cell, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        return when(
            cell.startswith('"'),
            concat(replace(quoted_text, lit('""'), lit('"')), suffix),
        ).otherwise(cell)

    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(rf',((?:"{QUOTED_TEXT_PATTERN})?[^,]*+)'), 1
    )
    return when(text.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )
