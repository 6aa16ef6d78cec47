"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, then by prefix hash, and only the remaining duplicate candidates are
normalized and hashed in full. Each step computes group sizes before shuffling and salts its hot keys,
so heavily duplicated texts do not cause skew.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from railtally.llm.frames import (
    prepare_document_join,
    restore_input_columns,
    salted_join,
    stash_input_columns,
)
from railtally.llm.runtime import kept, working_tables
from railtally.session import configure_session

PREFIX_CHARS = 64

# Columns that identify a row without reading its full text.
ROW_KEY_COLUMNS = ["id_hash", "length", "prefix"]

MAX_BLOOM_FILTER_WORDS = 1 << 20


def normalize_text(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, keeping the largest `doc_id` for each normalized text.

    Null and empty texts are treated as equal, and a null `doc_id` sorts lowest. Exactly one row per group
    is kept; ties on `doc_id` go to the row whose text sorts first. `prefix_chars` only affects how many
    texts are hashed in full. Empty input returns an empty DataFrame.
    """
    return restore_input_columns(
        _mark_duplicates(docs, prefix_chars),
        docs,
        keep_id="keep_id",
        group_size="group_size",
        kept="kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with the input columns unchanged."""
    return restore_input_columns(
        _mark_duplicates(docs, prefix_chars).where("kept"), docs
    )


def _mark_duplicates(docs: DataFrame, prefix_chars: int) -> DataFrame:
    prefix = normalize_text(substring("text", 1, prefix_chars))
    df = stash_input_columns(docs).withColumns(
        {
            "id_hash": xxhash64("doc_id"),
            "length": octet_length("text"),
            "prefix": xxhash64(prefix),
        }
    )
    with working_tables(configure_session(docs.sparkSession)) as materialize:
        candidate_keys = materialize(df.select(*ROW_KEY_COLUMNS))
        for keys in (["length"], ["length", "prefix"]):
            collisions = materialize(
                candidate_keys.groupBy(*keys).count().where("count > 1")
            )
            candidate_keys = materialize(
                salted_join(
                    candidate_keys, collisions, keys, "count", ["id_hash"]
                ).drop("count")
            )
        candidates = _apply_bloom_filter(df, candidate_keys).join(
            prepare_document_join(candidate_keys.distinct()), ROW_KEY_COLUMNS
        )
        hashed = materialize(candidates.select(*ROW_KEY_COLUMNS, "doc_id", _digest()))
        groups = kept(
            hashed.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
        )
        duplicates = kept(
            salted_join(hashed, groups, ["digest"], "group_size", ["id_hash"])
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(
                *[F.max(name).alias(name) for name in ("keep_id", "group_size")],
                count("*").alias("twins")
            )
            .where("group_size > 1 OR twins > 1")
        )
    df = df.join(prepare_document_join(duplicates), ROW_KEY_COLUMNS, "left").fillna(
        1, ["group_size", "twins"]
    )
    unique_key_df = df.where("twins = 1").withColumn(
        "keep_id", coalesce("keep_id", "doc_id")
    )
    unique_key_df = unique_key_df.withColumn("kept", _has_keep_id())
    if duplicates.where("twins > 1").isEmpty():
        return unique_key_df
    return unique_key_df.unionByName(
        _mark_tied_rows(df.where("twins > 1").drop("keep_id", "group_size"), groups)
    )


def _apply_bloom_filter(df: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Filter to candidate rows (plus false positives) at scan time, so that most texts are never shuffled.

    Each candidate sets one bit in a table of at most `MAX_BLOOM_FILTER_WORDS` rows. Saturating the filter
    only raises the false positive rate.
    """
    bit_position = {
        "word": pmod("id_hash", lit(MAX_BLOOM_FILTER_WORDS)),
        "bit": expr("shiftleft(1L, int(id_hash >>> 58))"),
    }
    bloom_filter = (
        candidate_keys.withColumns(bit_position)
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
    )
    return (
        df.withColumns(bit_position)
        .join(broadcast(bloom_filter), "word")
        .where("bits & bit != 0")
        .select(*df.columns)
    )


def _mark_tied_rows(tied_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Mark rows that share an ID, length and prefix, breaking ties by full text and then a materialized row ID."""
    numbered = kept(
        tied_df.select("*", _digest(), monotonically_increasing_id().alias("row"))
    )
    joined = salted_join(numbered, groups, ["digest"], "group_size", ["row"])
    first_row_id = F.min(struct("text", "row"))["row"].alias("row")
    kept_rows = kept(
        joined.where(_has_keep_id())
        .groupBy("digest")
        .agg(first_row_id)
        .select("row", lit(True).alias("kept"))
    )
    return (
        joined.join(prepare_document_join(kept_rows), "row", "left")
        .fillna(False, "kept")
        .drop("digest", "row")
    )


def _has_keep_id() -> Column:
    return col("doc_id").eqNullSafe(col("keep_id"))


def _digest() -> Column:
    return unhex(sha2(normalize_text(col("text")), 256)).alias("digest")
