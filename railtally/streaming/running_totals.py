"""Persist stateful streaming aggregates as a changelog, writing only the rows that each micro-batch updates.

    daily_totals_changes.parquet/batch=0000000130/      new values of the keys updated by batch 130
    daily_totals.parquet                                compacted store with the values through batch 127

State is stored in RocksDB with changelog checkpointing, so the cost of a batch depends on the keys it updates, not
on the size of the history. There is no watermark, so late rows are never dropped. The changelog is compacted into
the store every `BATCHES_PER_FOLD` batches, so a reader never has to merge more than that many.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from railtally.operators.groups import first_row_per_group
from railtally.sources import files
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import staged
from railtally.sources.store import empty_table, get_bucket_count
from railtally.streaming.arrivals import StreamingRun

BATCHES_PER_FOLD = 64

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session, applying any `STATE_SETTINGS` that the caller hasn't configured.

    A stream's shuffle partition count is fixed on its first run; it defaults here to one partition per core.
    """
    session = spark.newSession()
    defaults = {
        **STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    for name, value in (defaults | spark.conf.getAll).items():
        # isModifiable only recognizes Spark's own config keys.
        if session.conf.isModifiable(name) or name.startswith("spark.railtally."):
            session.conf.set(name, value)
    return session


class RunningTotals:
    """An output table of streaming aggregates with one row per key. `keys` must include the line and period."""

    def __init__(self, outputs: Outputs, table_name: str, keys: Sequence[str]):
        self.spark, self.keys = outputs.spark, list(keys)
        self.store = outputs.store(
            f"{table_name}.parquet", buckets=get_bucket_count(self.spark)
        )
        self.log = f"{outputs.folder}/{table_name}_changes.parquet"

    def follow(
        self,
        aggregates: DataFrame,
        streaming_run: StreamingRun,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Run a streaming aggregation grouped by the table's keys, then return the table.

        `transform` maps each updated aggregate in a micro-batch to one output row. It may use operations that
        streaming doesn't support, such as ordered window functions, but must read its input only once, since
        reading it updates the state.
        """
        update_writer = aggregates.writeStream.outputMode("update")
        writer = update_writer.foreachBatch(
            lambda batch_df, batch_id: self.record(transform(batch_df), batch_id)
        )
        streaming_run.run(writer, f"{self.log}/_progress")
        return (
            self.read()
            if self._last_batch() >= 0
            else transform(empty_table(self.spark, aggregates.schema))
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's updated rows. A batch replayed after a restart is recomputed to rebuild its state."""
        with files.temporary_folder(self.spark, self.log, "_drafts") as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            if not files.exists(self.spark, self._folder(batch_id)):
                files.move_without_overwrite(
                    self.spark, f"{staging_dir}/rows", self._folder(batch_id)
                )
        if (batch_id + 1) % BATCHES_PER_FOLD == 0 and (
            batch_ids := self._unfolded(batch_id)
        ):
            latest_rows = staged(self._newest(self._changes(batch_ids)))
            self.store.replace(
                latest_rows.select(*self.keys), latest_rows, f"through-{batch_id}"
            )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        batch_ids = self._unfolded(self._last_batch())
        if not batch_ids:
            return self.store.read()
        changes = self._changes(batch_ids)
        return self._newest(
            changes.unionByName(self.store.read(), True)
            if self.store.exists()
            else changes
        )

    def _unfolded(self, last_batch_id: int) -> range:
        prefix, _, batch_id = (self.store.last_load() or "").partition("-")
        return range(int(batch_id) + 1 if prefix == "through" else 0, last_batch_id + 1)

    def _changes(self, batch_ids: range) -> DataFrame:
        return self.spark.read.option("basePath", self.log).parquet(
            *map(self._folder, batch_ids)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_row_per_group(df, self.keys, [desc_nulls_last("batch")]).drop(
            "batch"
        )

    def _last_batch(self) -> int:
        return int(
            (
                files.get_last_glob_match(self.spark, f"{self.log}/batch=*") or "-1"
            ).removeprefix("batch=")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.log}/batch={batch_id:010d}"
