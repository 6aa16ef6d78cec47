"""Streaming ingestion of ridership files into long-format counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from railtally.operators import delivered_files, normalize, rollups
from railtally.plans import inputs
from railtally.sources.formats import collect_periods
from railtally.sources.outputs import Outputs
from railtally.sources.scratch import checkpointed
from railtally.sources.store import get_bucket_count
from railtally.sources.tables import Tables
from railtally.streaming.arrivals import LandingConfig, StreamingRun
from railtally.vocabulary import LINE_DAY_KEYS, MONTH_KEYS


def stream_ridership_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrivals: LandingConfig = LandingConfig(),
) -> DataFrame:
    """Keep each month's counts from its best file so far in the store delivered_counts.parquet.

    A file's records must be in ridership_rows by the time its row in ridership_files lands. Returns
    the daily figures of the stored counts, with the file that they came from.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files_store = outputs.store("held_files.parquet")
    counts_store = outputs.store(
        "delivered_counts.parquet", buckets=get_bucket_count(spark)
    )

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        new_files_df = checkpointed(delivered_files.filter_candidate_files(batch_df))
        periods = collect_periods(new_files_df)
        candidates_df = (
            new_files_df.unionByName(files_store.read(periods))
            if files_store.exists()
            else new_files_df
        )
        selected_df = checkpointed(
            delivered_files.select_monthly_files(candidates_df).join(
                new_files_df, "file_id", "left_semi"
            )
        )
        if counts_store.exists() and selected_df.isEmpty():
            return
        records_df = normalize.get_in_period_records(
            selected_df, inputs.load_file_rows(tables.within(periods), selected_df)
        )
        # Commit counts first. After a failure between the commits, the retry selects the same files and only updates `files_store`.
        counts_store.replace(
            selected_df.select(*MONTH_KEYS),
            normalize.to_long_counts(records_df, tables.read("stations")),
            load_id,
        )
        files_store.replace(selected_df.select(*MONTH_KEYS), selected_df, load_id)

    streaming_run = StreamingRun(spark, data_dir, arrivals)
    counts_df = streaming_run.feed(
        streaming_run.stream("ridership_files"), apply_batch, counts_store
    )
    return counts_df.groupBy(*LINE_DAY_KEYS, "file_id").agg(
        count("*").alias("row_count"), *rollups.direction_sums()
    )
