"""Landing zone configuration and query execution for streaming jobs."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from railtally.sources.csv_tables import quarantine_batch
from railtally.sources.store import VersionedStore, empty_table
from railtally.sources.tables import Tables


@dataclass(frozen=True)
class LandingConfig:
    """New files land in the tables of `folder`, such as `hourly_counts.parquet/`; by default in the input folder.

    Without an `interval`, such as '5 minutes', a job takes what has landed since its last run and
    ends. With one it keeps running.
    """

    folder: str | None = None
    files_per_batch: int = 10_000
    interval: str | None = None


class StreamingRun:
    """A single run of a streaming job, which opens the landing tables and runs queries on them.

    If a quarantine folder is set, a separate query quarantines the malformed records of each CSV table. It has
    its own checkpoint, so each record is quarantined exactly once, regardless of when the job is interrupted.
    """

    def __init__(self, spark: SparkSession, data_dir: str, arrivals: LandingConfig):
        self._arrivals = arrivals
        self._tables = Tables(spark, arrivals.folder or data_dir)
        self._damaged: dict[str, DataFrame] = {}

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame of the table's valid rows."""
        scan = self._tables.stream(table, self._arrivals.files_per_batch)
        if scan.damaged is not None:
            self._damaged[table] = scan.damaged
        return scan.sound

    def feed(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[DataFrame, str], None],
        target: VersionedStore,
    ) -> DataFrame:
        """Pass each micro-batch and its load ID to `apply_batch`, then return the current snapshot of `target`.

        The streaming checkpoint is stored inside the target, so the two can't be separated by accident.
        """
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch(batch_df, f"batch-{batch_id}")
        )
        self.run(writer, f"{target.path}/_progress")
        if not target.exists():
            apply_batch(empty_table(target.spark, stream_df.schema), "nothing-landed")
        return target.read()

    def run(self, writer: DataStreamWriter, checkpoint_dir: str) -> None:
        """Process all available files, and keep polling for new ones if a trigger interval is set."""
        writers = [writer.option("checkpointLocation", checkpoint_dir)]
        for table, malformed_df in self._damaged.items():
            quarantine_writer = malformed_df.writeStream.foreachBatch(
                partial(quarantine_batch, table)
            )
            writers.append(
                quarantine_writer.option(
                    "checkpointLocation", f"{checkpoint_dir}_damaged_{table}"
                )
            )
        if interval := self._arrivals.interval:
            _run_streams(
                [
                    stream_writer.trigger(processingTime=interval)
                    for stream_writer in writers
                ]
            )
        else:
            # Run the quarantine queries last so that they see every file the main query processed.
            for stream_writer in writers:
                _run_streams([stream_writer.trigger(availableNow=True)])


def _run_streams(writers: list[DataStreamWriter]) -> None:
    """Run the streaming queries until one terminates or fails, then stop the others."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(timeout=1) for query in queries):
            pass
