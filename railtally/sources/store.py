"""Mutable, versioned tables with atomic commits.

Spark's partition overwrite deletes a folder before moving the new one in, so a failure between the two
steps loses rows that can't be recomputed. A store instead writes changed periods to a new version
folder, then publishes a small commit file that maps each period to its version:

    hourly_counts.parquet/
        version=<id>/period=2024-05/part-...
        _commits/00000002-<load id>.json

A large store buckets each period by a hash of line_id, so updating one line rewrites only its bucket.
A partition ("part" in method names) is the unit of rewriting: '2024-05', or '2024-05/3' when bucketed.

A store supports a single writer and any number of concurrent readers.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from railtally.sources import files
from railtally.sources.formats import create_period_writer, create_reader
from railtally.sources.scratch import checkpointed

BUCKETS_SETTING = "spark.railtally.storeBuckets"
DEFAULT_BUCKETS = 8

# Up to this many buckets, one table scan per bucket is cheaper than a full sort or shuffle.
SMALL_BUCKET_COUNT = 16


def get_bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count for new large stores."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


class VersionedStore:
    """A table partitioned by period, with writes that are atomic and idempotent per load ID.

    The first write fixes the layout: the number of `buckets` (0 disables bucketing) and the
    `split_by` columns, which add subpartition folders so that readers can prune them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = (),
        buckets: int = 0,
        split_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.order = order
        self._layout_if_new = {"buckets": buckets, "split_by": list(split_by)}

    @property
    def buckets(self) -> int:
        return (self._last_commit() or self._layout_if_new).get("buckets", 0)

    def exists(self) -> bool:
        return self._commit_name() is not None

    def was_begun(self) -> bool:
        """Return whether the path has a store layout, even if the first write failed before committing."""
        return (
            files.get_last_glob_match(self.spark, f"{self.path}/version=v*") is not None
        )

    def has_load(self, load_id: str) -> bool:
        return self._commit_name(load_id) is not None

    def last_load(self) -> str | None:
        """Return the latest committed load ID, if any."""
        commit_name = self._commit_name()
        return commit_name and unquote(
            commit_name.partition("-")[2].removesuffix(".json")
        )

    def load_number(self, load_id: str) -> int:
        """Return the load's 1-based commit number, or the next number if it hasn't been committed."""
        return (
            _parse_commit_number(self._commit_name(load_id))
            or _parse_commit_number(self._commit_name()) + 1
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only some periods or partitions. Later commits don't affect it."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        versions = (
            commit["versions"]
            if partitions is None
            else _filter_versions(commit["versions"], partitions)
        )
        if not versions:
            return empty_table(self.spark, schema)
        df = create_reader(self.spark, self.path).load(
            self.period_folders(versions), schema=schema, basePath=self.path
        )
        if commit.get("buckets"):
            active_keys = ", ".join(
                f"'{version}/{partition}'" for partition, version in versions.items()
            )
            df = df.where(f"concat_ws('/', version, period, bucket) IN ({active_keys})")
        return df.select(*schema.names)

    def period_folders(self, versions: Mapping[str, str] | None = None) -> list[str]:
        """Return the period folders for the given partition versions, defaulting to the current snapshot."""
        versions = self._versions() if versions is None else versions
        return sorted(
            {
                self._folder(version, _get_partition_period(partition))
                for partition, version in versions.items()
            }
        )

    def replace_all(self, df: DataFrame) -> None:
        self.replace_parts(df, self._versions())

    def seed(self, df: DataFrame) -> None:
        """Run the initial load, unless the store already exists. `df` may be scanned once per bucket.

        A task that writes more partitions than its open file limit sorts all its rows on disk. The initial load spans
        all partitions, so each task filters its input to one bucket; with many buckets, the rows are shuffled instead.
        """
        if self.exists():
            return
        buckets = self.buckets
        if buckets > SMALL_BUCKET_COUNT:
            df = self._by_part(df)
        elif buckets:
            df = reduce(
                DataFrame.union,
                [
                    df.where(_bucket_expr(buckets) == bucket)
                    for bucket in range(buckets)
                ],
            )
        self.replace_parts(df, [], "seed")

    def replace_parts(
        self, df: DataFrame, partitions: Iterable[str], load_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in `df`, and clear the rest of the given periods or partitions."""
        if load_id and self.has_load(load_id):
            return
        if not self.exists() and files.has_entries_without_prefix(
            self.spark, self.path, "version="
        ):
            raise ValueError(
                f"{self.path} holds a table that isn't a store; choose another output folder"
            )
        version = f"v{uuid4().hex}"
        layout = self._last_commit() or self._layout_if_new
        buckets = layout.get("buckets", 0)
        split_by = layout.get("split_by", [])
        output_df = df.withColumn("bucket", _bucket_expr(buckets)) if buckets else df
        writer = create_period_writer(
            output_df,
            self.path,
            self.order,
            ["bucket", *split_by] if buckets else split_by,
        )
        writer.save(f"{self.path}/version={version}")

        old_versions = self._versions()
        replaced = _filter_versions(old_versions, partitions)
        versions = {
            partition: old_version
            for partition, old_version in old_versions.items()
            if partition not in replaced
        }
        versions.update(dict.fromkeys(self._parts_in(version, buckets), version))
        load_id = load_id or version
        commit_name = f"{self.load_number(load_id):08d}-{quote(load_id, safe='')}.json"
        commit = {
            "schema": df.schema.jsonValue(),
            "buckets": buckets,
            "split_by": split_by,
            "versions": versions,
        }
        files.publish_text(
            self.spark, f"{self.path}/_commits", commit_name, json.dumps(commit)
        )

    def replace(
        self, keys_df: DataFrame, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Delete the stored rows that match `keys_df` on all its columns, and insert `df`.

        `keys_df` must include period, plus line_id if bucketed. It is read twice, and only its partitions are rewritten.
        """
        partitions = self.parts_of(keys_df)
        if self.exists():
            df = df.unionByName(
                self.read(partitions).join(keys_df, keys_df.columns, "left_anti")
            )
        self.replace_parts(df, partitions, load_id)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fns: Mapping[str, Callable[[str], Column]],
        load_id: str,
    ) -> list[str]:
        """Upsert partial aggregates by period and `keys`, and return the affected partitions.

        `merge_fns` maps each column to keep to the aggregate function that merges its stored and new values.
        """
        df = checkpointed(df.select("period", *keys, *merge_fns))
        partitions = self.parts_of(df)
        if self.exists():
            agg_exprs = [
                merge_fn(name).alias(name) for name, merge_fn in merge_fns.items()
            ]
            df = (
                df.unionByName(self.read(partitions))
                .groupBy("period", *keys)
                .agg(*agg_exprs)
            )
        self.replace_parts(self._by_part(df), partitions, load_id)
        return partitions

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partitions of `df`. The result is bounded by periods * buckets at any data volume."""
        return sorted(row[0] for row in df.select(self._part()).distinct().collect())

    def obsolete_folders(self) -> list[str]:
        """List folders the current snapshot doesn't reference. A retention job may delete them while no job is writing."""
        current_versions = self._versions()
        buckets = self.buckets
        return [
            self._folder(version, partition)
            for version in files.list_partition_values(self.spark, self.path, "version")
            for partition in self._parts_in(version, buckets)
            if current_versions.get(partition) != version
        ]

    def _part(self) -> Column:
        buckets = self.buckets
        return (
            concat_ws("/", "period", _bucket_expr(buckets))
            if buckets
            else col("period")
        )

    def _by_part(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("part", self._part()).hint("rebalance", "part").drop("part")
        )

    def _parts_in(self, version: str, buckets: int) -> list[str]:
        periods = files.list_partition_values(
            self.spark, f"{self.path}/version={version}", "period"
        )
        if not buckets:
            return periods
        return [
            f"{period}/{bucket}"
            for period in periods
            for bucket in files.list_partition_values(
                self.spark, self._folder(version, period), "bucket"
            )
        ]

    def _folder(self, version: str, partition: str) -> str:
        return (
            f"{self.path}/version={version}/period={partition.replace('/', '/bucket=')}"
        )

    def _commit_name(self, load_id: str | None = None) -> str | None:
        """Return the commit file name for `load_id`, defaulting to the latest commit."""
        load_pattern = "*" if load_id is None else quote(load_id, safe="")
        return files.get_last_glob_match(
            self.spark, f"{self.path}/_commits/????????-{load_pattern}.json"
        )

    def _last_commit(self) -> dict | None:
        name = self._commit_name()
        return (
            json.loads(files.read_text(self.spark, f"{self.path}/_commits/{name}"))
            if name
            else None
        )

    def _versions(self) -> dict[str, str]:
        commit = self._last_commit()
        return commit["versions"] if commit else {}


def is_store(spark: SparkSession, path: str) -> bool:
    return not files.is_file(spark, path) and VersionedStore(spark, path).was_begun()


def get_current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the data folders of an unbucketed table: the current period folders for a store, otherwise `path`."""
    return (
        VersionedStore(spark, path).period_folders()
        if is_store(spark, path)
        else [path]
    )


def _bucket_expr(buckets: int) -> Column:
    return pmod(xxhash64("line_id"), lit(buckets))


def _get_partition_period(partition: str) -> str:
    return partition.partition("/")[0]


def _filter_versions(
    versions: Mapping[str, str], partitions: Iterable[str]
) -> dict[str, str]:
    """Filter the partition-to-version mapping to the given periods or partitions."""
    requested = set(partitions)
    return {
        key: version
        for key, version in versions.items()
        if key in requested or _get_partition_period(key) in requested
    }


def _parse_commit_number(commit_name: str | None) -> int:
    return int(commit_name.partition("-")[0]) if commit_name else 0


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from query plans."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where("false")
