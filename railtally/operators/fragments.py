"""Build documents that may be too large for a single row.

A month's quality report grows with its findings, and its page with its stations. Each document is defined as a
sequence of parts: short strings computed from the month's single row, and *repeated sections* with one row per
entry. It is kept as numbered fragments until `month_files` streams them to the output file.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    to_json,
    when,
)

from railtally.functions.columns import record
from railtally.vocabulary import MONTH_KEYS


class RepeatedSection(NamedTuple):
    """The non-null `text` values of a month's `rows`, ordered by `position` (nulls first) and separated by `joint`."""

    rows: DataFrame
    text: Column
    joint: str


DocumentPart = Column | str | RepeatedSection


class DocumentFragments(NamedTuple):
    """Fragment rows (line_id, period, ending, position, section, joint, text) and all their file suffixes."""

    fragments: DataFrame
    endings: Sequence[str]


def assemble_documents(
    documents: DataFrame,
    parts: Sequence[DocumentPart],
    suffixes: Sequence[str],
    suffix_column: Column | None = None,
) -> DocumentFragments:
    """Build the fragments of one document per row of `documents`, evaluating columns in `parts` against that row.

    The first part must not be a `RepeatedSection`. If a month has files with several `suffixes`, `suffix_column`
    assigns document rows and section rows to a file. Section rows without a matching document are never written.
    """
    keys = [
        *MONTH_KEYS,
        lit(suffixes[0] if suffix_column is None else suffix_column).alias("ending"),
    ]
    scalar_sections, repeated_sections = [], {}
    for is_repeated, consecutive_parts in groupby(
        enumerate(parts),
        lambda indexed_part: isinstance(indexed_part[1], RepeatedSection),
    ):
        if is_repeated:
            for section, part in consecutive_parts:
                repeated_sections.setdefault(part.rows, []).append(
                    record(section=section, joint=part.joint, text=part.text)
                )
        else:
            sections, texts = zip(*consecutive_parts)
            scalar_sections.append(
                record(
                    section=sections[0], joint="", text=concat_ws("", *map(lit, texts))
                )
            )
    sections_by_source = {
        documents.withColumn("position", lit(0)): scalar_sections,
        **repeated_sections,
    }
    position = col("position").cast("long")
    fragments = [
        df.select(*keys, position, inline(array(*sections)))
        for df, sections in sections_by_source.items()
    ]
    return DocumentFragments(
        reduce(DataFrame.union, fragments).where("text IS NOT NULL"), suffixes
    )


def to_unclosed_json(struct_column: Column) -> Column:
    """Serialize a struct as a JSON object without the closing brace, so that more fields can be appended."""
    return regexp_replace(
        to_json(struct_column, {"ignoreNullFields": "false"}), r"\}\z", ""
    )


def json_array_section(df: DataFrame, array_column: str) -> RepeatedSection:
    """Serialize the `array_column` elements of all of a month's rows as one JSON array, without the brackets."""
    return RepeatedSection(
        df,
        when(
            size(array_column) > 0,
            regexp_extract(to_json(array_column), r"(?s)\A\[(.*)\]\z", 1),
        ),
        ",",
    )
