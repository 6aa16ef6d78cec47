"""Read and write tables in a job's output folder."""

from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from railtally.operators.fragments import DocumentFragments
from railtally.operators.groups import stacked
from railtally.sources import files, month_files
from railtally.sources.published import (
    PublishedTable,
    Scope,
    line_range_label,
    get_range_width,
)
from railtally.sources.scratch import checkpointed, create_scratch_folder
from railtally.sources.store import VersionedStore
from railtally.vocabulary import MONTH_KEYS

# Up to this many output partitions, skip rebalancing and let every task write its own file to each.
FEW_FOLDERS = 32


class Outputs:
    """Tables written as `<folder>/<table>.<format>/period=yyyy-MM/lines=<first>..<last>/`; see `published`.

    If `folder` is omitted, tables go to a scratch folder that is deleted when the application exits.
    `months` holds the line_id and period of every month the job processes, so that months which no longer
    produce rows are cleared. It defaults to the months present in each table's new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        months: DataFrame | Scope | None = None,
    ):
        self.spark = spark
        self.folder = str(folder) if folder else create_scratch_folder(spark, "output")
        self._months, self._measuring = months, Lock()

    @property
    def scope(self) -> Scope:
        """The processed months, computed lazily on first access."""
        with self._measuring:
            if not isinstance(self._months, Scope):
                self._months = Scope.of(self._months)
        return self._months

    def over(self, months: DataFrame | Scope) -> "Outputs":
        """Return an `Outputs` for the same folder, scoped to `months`."""
        return Outputs(self.spark, self.folder, months)

    def store(
        self,
        name: str,
        sort_by: Sequence[str] = (),
        buckets: int = 0,
        split_by: Sequence[str] = (),
    ) -> VersionedStore:
        """Return a versioned store in this folder, for data that a rerun cannot recompute."""
        return VersionedStore(
            self.spark, f"{self.folder}/{name}", sort_by, buckets, split_by
        )

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/{name}", self._given_scope())

    def periods(self, name: str) -> list[str]:
        return files.list_partition_values(
            self.spark, f"{self.folder}/{name}", "period"
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Prepare a large table for a `gathered` write, rebalancing by output partition if it spans many of them."""
        scope = self.scope
        width = get_range_width(self.spark, self.scope)
        if (
            len(scope.periods)
            * (scope.last_line // width - scope.first_line // width + 1)
            <= FEW_FOLDERS
        ):
            return df
        return (
            df.select("*", line_range_label(width))
            .hint("rebalance", "period", "lines")
            .drop("lines")
        )

    def gathered(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Materialize several text tables and rebalance them for `write` in one shared shuffle."""
        packed = [
            df.select(*MONTH_KEYS, struct(*df.columns).alias(name))
            for name, df in tables.items()
        ]
        combined = stacked(*packed).select(
            "*", line_range_label(get_range_width(self.spark, self._given_scope()))
        )
        rebalanced = checkpointed(combined.hint("rebalance", "period", "lines"))
        return {
            name: rebalanced.where(col(name).isNotNull()).select(f"{name}.*")
            for name in tables
        }

    def write(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite the processed months with `df`, then read back and return the written rows.

        Other periods, and other lines in the same period, are preserved. Rows are first rebalanced by output
        partition, unless they are already `gathered`.
        """
        table = self.table(name)
        if not table.periods:
            table.write(df, sort_by, gathered, None)
            return table.read(df).select(*df.columns)
        if self._months is None:
            df = checkpointed(df)
            return self.over(df).write(name, df, sort_by, gathered)
        shares_periods = table.shares_periods(self.scope)
        table.write(df, sort_by, gathered, self.scope if shares_periods else None)
        written = table.read(df).where(table.may_hold(self.scope))
        return (self._processed(written) if shares_periods else written).select(
            *df.columns
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Like `write`, but without reading the rows back, which avoids listing all of the table's partitions."""
        table = self.table(name)
        if table.periods and self._months is None:
            df = checkpointed(df)
            self.over(df).publish(name, df, sort_by, gathered)
        else:
            is_rerun = table.periods and table.shares_periods(self.scope)
            table.write(df, sort_by, gathered, self.scope if is_rerun else None)

    def write_files(self, tables: Mapping[str, DocumentFragments]) -> None:
        """Write one file per document. Truncate the files of processed months that no longer have a document."""
        is_rerun = any(self.periods(name) for name in tables)
        month_files.write(
            self.spark, self.folder, tables, self.scope if is_rerun else None
        )

    def read_lines(self, name: str) -> DataFrame:
        """Read the processed months' `write_files` output as (line_id, period, file, text) chunks of complete lines."""
        return month_files.read_lines(self.table(name), self.scope)

    def _given_scope(self) -> Scope | None:
        return None if self._months is None else self.scope

    def _processed(self, df: DataFrame) -> DataFrame:
        return df.join(self.scope.months, MONTH_KEYS, "left_semi")
