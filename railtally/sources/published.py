"""Published tables: plain files that any tool can read, partitioned by period and line range.

    daily_summary.csv/period=2024-05/lines=0..63/part-...

A rerun rewrites only the files that contain its months. Each is atomically replaced, under the same name, by a copy
without those months, and new rows go to separate files. Rows from other months never move between files, so a
failure cannot lose or duplicate them. To repair the months of an interrupted rerun, run it again.

Published files are never deleted. A file with no remaining rows is overwritten with new rows or with an empty table.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import zip_longest
from posixpath import basename
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from railtally.sources import files, task_files
from railtally.sources.formats import (
    WRITE_OPTIONS,
    infer_format,
    create_period_writer,
    create_reader,
    create_table_writer,
)
from railtally.sources.scratch import (
    checkpointed,
    write_with_metrics,
    run_through,
    staged,
)
from railtally.vocabulary import MONTH_KEYS
from railtally.workers import configure_workers

LINES_PER_RANGE_CONF = "spark.railtally.linesPerRange"
DEFAULT_RANGE_WIDTH = 64

# A partition costs as much to write and list as thousands of rows, so cap the range count and widen ranges instead.
MAX_RANGES = 16

# Matches periods that need no escaping in a folder name, and so cannot resolve to another folder.
PLAIN_NAME_PATTERN = re.compile(r"[\w+-]+")

FOLDER = ["period", "lines"]
FILE_KEYS = [*FOLDER, "_file"]
MOVE_SCHEMA = pa.schema({"draft": pa.string(), "target": pa.string()})


class Scope(NamedTuple):
    """The distinct months that a job processes, with their periods and minimum and maximum line ids."""

    months: DataFrame
    periods: list[str]
    first_line: int
    last_line: int

    @classmethod
    def of(cls, months: DataFrame) -> "Scope":
        distinct_months, metrics = write_with_metrics(
            staged, months.select(*MONTH_KEYS).distinct(), **cls.extent()
        )
        return cls(distinct_months, **metrics)

    @staticmethod
    def extent(condition: Column | bool = True) -> dict[str, Column]:
        """Return aggregate expressions for periods, first_line and last_line over the months matching `condition`."""
        line_id, period = (when(lit(condition), col(name)) for name in MONTH_KEYS)
        bounds = {
            "first_line": zeroifnull(F.min(line_id)),
            "last_line": zeroifnull(F.max(line_id)),
        }
        return {"periods": collect_set(period), **bounds}


def get_range_width(spark: SparkSession, scope: Scope | None = None) -> int:
    """Return the line range width for a new table: the configured value, or one sized for its initial scope."""
    if configured_width := spark.conf.get(LINES_PER_RANGE_CONF, None):
        return int(configured_width)
    width = DEFAULT_RANGE_WIDTH
    while scope and scope.last_line // width - scope.first_line // width >= MAX_RANGES:
        width *= 2
    return width


def line_range_label(width: int) -> Column:
    """Return the `lines` partition value for each row. A null line_id is treated as 0."""
    line_id = zeroifnull("line_id")
    range_start = line_id - pmod(line_id, lit(width))
    return concat_ws("..", range_start, range_start + (width - 1)).alias("lines")


class PublishedTable:
    """The table currently stored at `path`. Its line range width is fixed by the first write."""

    def __init__(self, spark: SparkSession, path: str, scope: Scope | None = None):
        self.spark, self.path = spark, path
        names = [
            name
            for name in files.list_names(spark, path)
            if not name.startswith(("_", "."))
        ]
        self.periods = [
            name.removeprefix("period=") for name in names if name.startswith("period=")
        ]
        range_dir = self.periods and files.get_last_glob_match(
            spark, f"{path}/period={self.periods[-1]}/[^_.]*"
        )
        if len(self.periods) < len(names) or (
            range_dir and not range_dir.startswith("lines=")
        ):
            raise ValueError(
                f"{path} holds a table that isn't laid out by period and lines; choose another folder"
            )
        first, last = (
            range_dir.removeprefix("lines=").split("..")
            if range_dir
            else (1, get_range_width(spark, scope))
        )
        self.width = int(last) - int(first) + 1

    def read(self, schema_df: DataFrame) -> DataFrame:
        return create_reader(self.spark, self.path).load(
            self.path, schema=schema_df.withColumn("lines", lit("")).schema
        )

    def shares_periods(self, scope: Scope) -> bool:
        """Return whether the table has a partition for any period in `scope`."""
        if invalid_periods := [
            period
            for period in scope.periods
            if not PLAIN_NAME_PATTERN.fullmatch(period)
        ]:
            raise ValueError(
                f"{invalid_periods[0]!r} can't be the period of a published table"
            )
        return not set(self.periods).isdisjoint(scope.periods)

    def may_hold(self, scope: Scope) -> Column:
        """Return a filter for the partitions that may contain months in `scope`, so Spark can prune the rest."""
        first_line = substring_index("lines", "..", 1).cast("long")
        overlaps_scope = first_line.between(
            scope.first_line - scope.first_line % self.width, scope.last_line
        )
        return col("period").isin(scope.periods) & overlaps_scope

    def write(
        self,
        df: DataFrame,
        sort_by: Sequence[str],
        gathered: bool,
        overwrite_scope: Scope | None,
    ) -> None:
        """Add `df` and remove the existing rows in `overwrite_scope`. All output is staged before the table changes."""
        with files.temporary_folder(
            self.spark, self.path.rpartition("/")[0], "_drafts"
        ) as staging_dir:
            output_df = df.select("*", line_range_label(self.width))
            if infer_format(self.path) == "parquet" and not gathered:
                # Tasks and partitions both grow with the line count, so one file per task per partition is quadratic.
                output_df = output_df.hint("rebalance", *FOLDER).sortWithinPartitions(
                    *FOLDER, "line_id", *sort_by
                )
            create_period_writer(
                output_df, self.path, sort_by, ["lines"], gathered
            ).save(f"{staging_dir}/new")
            if not files.exists(self.spark, self.path):
                files.move_without_overwrite(
                    self.spark, f"{staging_dir}/new", self.path
                )
                return
            if overwrite_scope:
                self._swap_files(
                    staging_dir,
                    self._draft_other_months(staging_dir, df, sort_by, overwrite_scope),
                    df,
                    overwrite_scope,
                )
            for period in set(
                files.list_partition_values(self.spark, f"{staging_dir}/new", "period")
            ) - set(self.periods):
                files.move_without_overwrite(
                    self.spark,
                    f"{staging_dir}/new/period={period}",
                    f"{self.path}/period={period}",
                )

    def _draft_other_months(
        self,
        drafts: str,
        schema_df: DataFrame,
        sort_by: Sequence[str],
        overwrite_scope: Scope,
    ) -> DataFrame:
        """Return the files that contain months in `overwrite_scope`, and stage the rows to retain from each."""
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        existing = (
            self.read(schema_df)
            .withColumn("_file", file_name)
            .where(self.may_hold(overwrite_scope))
        )
        overwrite_keys = overwrite_scope.months.select(
            struct(*MONTH_KEYS).alias("_replaced")
        )
        existing = existing.join(
            overwrite_keys,
            [
                col(key).eqNullSafe(overwrite_keys["_replaced"][key])
                for key in MONTH_KEYS
            ],
            "left",
        )
        row_counts = existing.groupBy(*FILE_KEYS).agg(
            count("*").alias("rows"), count("_replaced").alias("going")
        )
        affected_files = row_counts.where("going > 0").selectExpr(
            *FILE_KEYS, "xxhash64(_file) AS draft", "rows - going AS staying"
        )
        affected_files, metrics = write_with_metrics(
            staged, affected_files, staying=F.sum("staying")
        )
        if metrics["staying"]:
            retained = existing.where("_replaced IS NULL").join(
                affected_files.where("staying > 0"), FILE_KEYS
            )
            partition_cols = ["period", "lines", "draft"]
            by_file = retained.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, "line_id", *sort_by
            )
            writer = create_table_writer(
                by_file.select(*schema_df.columns, *partition_cols[1:]),
                self.path,
                partition_cols[1:],
            )
            writer.save(f"{drafts}/kept", maxRecordsPerFile=0)
        return affected_files

    def _swap_files(
        self,
        drafts: str,
        affected_files: DataFrame,
        schema_df: DataFrame,
        overwrite_scope: Scope,
    ) -> None:
        """Plan and run the file moves on the executors. The plan is checkpointed first, so retried tasks reuse it."""
        qualified_paths = files.qualify_path(
            configure_workers(self.spark), drafts
        ), files.qualify_path(self.spark, self.path)
        scope_partitions = overwrite_scope.months.where(
            col("period").isin(self.periods)
        ).select("period", line_range_label(self.width))
        old_files = collect_list(
            when(col("_file").isNotNull(), struct("_file", "draft", "staying"))
        )
        folders = (
            affected_files.unionByName(scope_partitions, True)
            .groupBy("period", "lines")
            .agg(old_files.alias("touched"))
        )
        plan = folders.mapInArrow(
            partial(_plan_file_moves, *qualified_paths), "draft string, target string"
        )
        plan, metrics = write_with_metrics(
            checkpointed,
            plan.hint("rebalance", "target"),
            unused=expr("count_if(draft IS NULL)"),
        )
        if metrics["unused"]:
            table_format = infer_format(self.path)
            empty_df = schema_df.drop("period").where("false")
            empty_df.write.save(
                f"{drafts}/blank", table_format, **WRITE_OPTIONS[table_format]
            )
        run_through(
            plan.mapInArrow(partial(_make_moves, qualified_paths[0]), plan.schema)
        )


def _plan_file_moves(
    drafts: str, table: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each affected file with its staged replacement (null to empty it), and give other staged files new paths."""
    (filesystem, drafts), (_, table) = map(task_files.file_system, (drafts, table))
    for entry in (entry for batch in folders for entry in batch.to_pylist()):
        folder, moves, reusable_names = (
            "period={period}/lines={lines}".format(**entry),
            [],
            [],
        )
        for file in entry["touched"]:
            if file["staying"]:
                (staged_path,) = task_files.list_data_files(
                    filesystem, f"{drafts}/kept/{folder}/draft={file['draft']}"
                )
                moves.append((staged_path, file["_file"]))
            else:
                reusable_names.append(file["_file"])
        moves += zip_longest(
            task_files.list_data_files(filesystem, f"{drafts}/new/{folder}"),
            sorted(reusable_names),
        )
        rows = [
            {
                "draft": staged_path,
                "target": f"{table}/{folder}/{name or basename(staged_path)}",
            }
            for staged_path, name in moves
        ]
        yield pa.RecordBatch.from_pylist(rows, MOVE_SCHEMA)


def _make_moves(
    drafts: str, plan: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, drafts = task_files.file_system(drafts)
    for moves in plan:
        for staged_path, target in zip(
            moves["draft"].to_pylist(), moves["target"].to_pylist()
        ):
            if staged_path is None:
                staged_path = f"{drafts}/{uuid4().hex}"
                task_files.copy(
                    filesystem,
                    task_files.list_data_files(filesystem, f"{drafts}/blank")[0],
                    staged_path,
                )
            task_files.commit_file(filesystem, staged_path, target)
        yield moves
