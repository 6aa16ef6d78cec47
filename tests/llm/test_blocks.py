import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from railtally.llm.blocks import (
    BoundedCache,
    TokenizedBlock,
    block_slices,
    sliding_window_reduce,
)
from railtally.llm.frames import salted_join
from railtally.llm.runtime import SHUFFLE_CLEANUP_CONF, working_tables
from railtally.sources import files
from tests.support import spark_settings

TEXTS_STRATEGY = st.lists(
    st.text(alphabet="ab é\t\n\x0b\x00\x1f\xa0", max_size=60)
    | st.text("ab", min_size=30, max_size=40),
    min_size=1,
)


@given(TEXTS_STRATEGY)
def test_tokenizes_on_ascii_whitespace_and_hashes_by_content(texts):
    block = TokenizedBlock(pa.array(["before", *texts])[1:])
    tokens = [
        block.data[start:end].tobytes() for start, end in zip(block.starts, block.ends)
    ]
    assert tokens == [word for text in texts for word in text.encode().split()]
    assert block.counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = block.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@given(st.lists(st.integers(0, 99)), st.integers(1, 20))
def test_sliding_window_reduce_covers_every_window(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_reduce(np.minimum, np.array(values), width).tolist() == expected
    )


def test_block_slices_cover_all_rows_without_splitting_any():
    assert block_slices(pa.array(["a" * 5000, "b", None, "c" * 900]), 1000) == [
        slice(0, 1),
        slice(1, 4),
    ]
    assert block_slices(pa.array([], pa.string())) == []


def test_bounded_cache_respects_size_limit():
    cache = BoundedCache(str.upper, limit=4)
    assert [cache[word] for word in [*"abcdefgh", "z" * 100]] == [
        *"ABCDEFGH",
        "Z" * 100,
    ]
    assert len(cache) <= 4 and "a" in cache


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2000, 0, id) AS key")
    key_counts = skewed_df.where("key < 2500").groupBy("key").count()
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = salted_join(
            skewed_df, key_counts, ["key"], "count", ["id"], "left"
        ).withColumn("task", spark_partition_id())
        rows = joined.collect()
    assert [row["count"] for row in sorted(rows)] == [2000] * 2000 + [1] * 500 + [
        None
    ] * 500
    assert (
        len(rows) == 3000 and len({row["task"] for row in rows if row["key"] == 0}) > 4
    )


def test_working_tables_deletes_files_and_restores_config_on_exit(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with working_tables(spark) as materialize:
        (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert files.exists(spark, path)
    assert (
        not files.exists(spark, path)
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_setting
    )
