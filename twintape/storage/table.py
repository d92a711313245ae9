"""A partitioned Parquet table with atomic commits.

Each commit creates a new version. It holds only the partitions that were rewritten or appended to,
and a manifest that references earlier versions for the rest. A merge therefore rewrites only the
affected partitions, and an interrupted write leaves the table unchanged.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twintape.session import setting
from twintape.storage.editions import VersionedOutput
from twintape.storage.files import FileSystem
from twintape.storage.scratch import is_broadcastable, broadcast_if_small, staged

Transform = Callable[[DataFrame], DataFrame]

_MANIFEST_FILE = "contents.json"
_PARTITION_COLUMN = "part"
_LABEL_SEPARATOR = "~"
# Each incremental write adds files to a partition. After this many, the next rewrite compacts them.
_MAX_ADDITIONS = 8
# Parquet bytes per task (a few files) when copying unchanged rows. One open writer per partition avoids a sort.
_CARRIED_PER_TASK = "32m"
_MAX_OPEN_FILES = 16


class Partitioning(NamedTuple):
    """A partition transform: a SQL expression over one column with low-cardinality, path-safe, non-null values."""

    column: str
    label: str


def by_value(column: str) -> Partitioning:
    """Partition by the value of a low-cardinality column."""
    return Partitioning(column, column)


def by_day(column: str) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning(column, f"string(date({column}))")


def by_month(column: str) -> Partitioning:
    """Partition by the month of a timestamp or date column."""
    return Partitioning(column, f"left(string(date({column})), 7)")


def by_year(column: str) -> Partitioning:
    """Partition by the year of a timestamp or date column."""
    return Partitioning(column, f"string(year({column}))")


def by_block(column: str, bits: int) -> Partitioning:
    """Partition an integer column into ranges of 2**bits consecutive values."""
    return Partitioning(column, f"string(shiftright({column}, {bits:d}))")


def by_hash(column: str, buckets: int) -> Partitioning:
    """Hash-partition a column into a fixed number of buckets."""
    return Partitioning(column, f"string(pmod(xxhash64({column}), {buckets:d}))")


class Table:
    """A versioned table at `path`, partitioned by the transforms in `layout`.

    Partition by the columns used for lookups. An existing table keeps the layout that it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, *layout: Partitioning) -> None:
        self.path = path
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._editions = VersionedOutput(spark, path)
        is_new = layout and not self.exists()
        self._layout = (
            layout
            if is_new
            else [Partitioning(*spec) for spec in self._contents()["layout"]]
        )

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._editions.exists()

    def version(self) -> int:
        """Return the current version number, which is the number of commits so far."""
        return self._editions.latest_number()

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that later commits don't affect.

        If `like` is given, prune the partitions that cannot match any of its rows on the shared columns.
        """
        return self._read(None if like is None else self._partitions_like(like))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`. Passing the table's own rows compacts its small files."""
        self._publish(df, kept_pieces=[])

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._publish(df, self._pieces())

    def insert_new(self, df: DataFrame, on: Sequence[str]) -> None:
        """Append the rows of `df` that match no existing row on the key columns `on`."""
        if not self.exists():
            self.overwrite(df)
            return
        with staged(df) as incoming_df:
            if not incoming_df.isEmpty():
                self.append(
                    incoming_df.join(
                        self._matching(incoming_df.select(*on)), list(on), "left_anti"
                    )
                )

    def merge(self, df: DataFrame, on: Sequence[str], resolve: Transform) -> None:
        """Upsert `df` on the key columns `on`, applying `resolve` to its union with the matching existing rows.

        `resolve` is first applied to `df` alone, so it must accept its own output.
        """
        if not self.exists():
            self.overwrite(resolve(df))
            return
        with staged(resolve(df)) as incoming_df:
            self._rewrite(
                incoming_df.select(*on),
                lambda matched_df: resolve(matched_df.unionByName(incoming_df)),
            )

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Replace the rows matching `keys` with `df`, which may be empty or contain new keys."""
        self._rewrite(keys, lambda _: df)

    def refresh(self, source: "Table", keys: DataFrame, transform: Transform) -> None:
        """Incrementally update this table to `transform(source)` by recomputing the changed groups in `keys`."""
        if not self.exists():
            self.overwrite(transform(source.read()))
            return
        with staged(keys.distinct()) as changed_keys:
            self.replace(changed_keys, transform(source._matching(changed_keys)))

    def superseded_editions(self) -> list[str]:
        """List unreferenced version directories, which are safe to delete once their last reader has finished."""
        older_versions = self._editions.names()[:-1]
        referenced_versions = {version for _, version in self._pieces()}
        return [
            f"{self.path}/{name}"
            for name in older_versions
            if name not in referenced_versions
        ]

    def clean_up(self) -> None:
        """Delete the unreferenced versions committed by this instance. Versions from earlier runs are never deleted."""
        own_versions = self._editions.published_here
        for version_dir in own_versions.keys() & self.superseded_editions():
            own_versions.pop(version_dir).discard()

    def _contents(self) -> dict:
        return json.loads(
            self._files.read_text(f"{self._editions.current()}/{_MANIFEST_FILE}")
        )

    def _pieces(self) -> list[list[str]]:
        """Return the [partition, version] manifest entry of each active data directory."""
        return self._contents()["pieces"] if self.exists() else []

    def _additions(self) -> Counter[str]:
        """Return the number of incremental writes to each partition since it was last compacted."""
        return Counter(self._contents().get("additions") if self.exists() else None)

    def _read(self, partitions: Collection[str] | None) -> DataFrame:
        manifest = self._contents()
        schema = StructType.fromJson(manifest["schema"])
        data_dirs = [
            f"{self.path}/{version}/rows/{_PARTITION_COLUMN}={partition}"
            for partition, version in manifest["pieces"]
            if partitions is None or partition in partitions
        ]
        if not data_dirs:
            return self._spark.createDataFrame([], schema).limit(0)
        # By default Spark would start one task per directory, just to list a few files.
        parallelism = self._spark.sparkContext.defaultParallelism
        with setting(
            self._spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            return self._spark.read.schema(schema).parquet(*data_dirs)

    def _partitions_like(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that match a row of `df` on all partition values derivable from it."""
        existing = {
            partition: partition.split(_LABEL_SEPARATOR)
            for partition, _ in self._pieces()
        }
        exprs = {
            i: spec.label
            for i, spec in enumerate(self._layout)
            if spec.column in df.columns
        }
        requested = set(map(tuple, df.selectExpr(*exprs.values()).distinct().collect()))
        return {
            partition
            for partition, values in existing.items()
            if tuple(values[i] for i in exprs) in requested
        }

    def _matching(self, keys: DataFrame) -> DataFrame:
        return self.read(like=keys).join(
            broadcast_if_small(keys), keys.columns, "left_semi"
        )

    def _rewrite(self, keys: DataFrame, transform: Transform) -> None:
        """Replace the existing rows matching `keys` with the result of applying `transform` to them.

        If the keys can be broadcast, the other rows in the affected partitions are copied without a shuffle.
        """
        has_partition_columns = all(
            spec.column in keys.columns for spec in self._layout
        )
        partitions = self._partitions_like(
            keys if has_partition_columns else self._matching(keys)
        )
        if not partitions and keys.isEmpty():
            return
        existing_df = self._read(partitions)
        can_broadcast = is_broadcastable(keys)
        lookup_df = F.broadcast(keys) if can_broadcast else keys
        unchanged_df = existing_df.join(lookup_df, keys.columns, "left_anti").select(
            *existing_df.columns
        )
        updated_df = transform(existing_df.join(lookup_df, keys.columns, "left_semi"))
        retained_entries = [
            entry for entry in self._pieces() if entry[0] not in partitions
        ]
        write_counts = self._additions()
        if can_broadcast and all(
            write_counts[partition] < _MAX_ADDITIONS for partition in partitions
        ):
            with setting(
                existing_df.sparkSession,
                "spark.sql.files.maxPartitionBytes",
                _CARRIED_PER_TASK,
            ):
                self._publish(updated_df, retained_entries, carried=unchanged_df)
        else:
            self._publish(unchanged_df.unionByName(updated_df), retained_entries)

    def _publish(
        self,
        df: DataFrame,
        kept_pieces: list[list[str]],
        carried: DataFrame | None = None,
    ) -> None:
        """Commit `df`, shuffled by partition, along with the unchanged `carried` rows, copied without a shuffle."""
        # Rebalancing writes one file for a small partition and splits a large one. Small files cost as much to open
        # as large ones, so use all cores regardless of data size.
        partitioned_df = (
            self._labelled(df)
            .hint("rebalance", _PARTITION_COLUMN)
            .sortWithinPartitions(*self._order())
        )
        if carried is None:
            self._write(partitioned_df, kept_pieces)
            return
        with setting(
            carried.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            _MAX_OPEN_FILES,
        ):
            self._write(
                self._labelled(carried).unionByName(partitioned_df),
                kept_pieces,
                is_gathered=False,
            )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _PARTITION_COLUMN,
            F.concat_ws(
                _LABEL_SEPARATOR, *(F.expr(spec.label) for spec in self._layout)
            ),
        )

    def _order(self) -> list[str]:
        return [_PARTITION_COLUMN, *(spec.column for spec in self._layout)]

    def _write(
        self, df: DataFrame, kept_pieces: list[list[str]], is_gathered: bool = True
    ) -> None:
        """Commit `df` as a new version without repartitioning. It must already have the partition column."""
        parallelism_conf = setting(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        )
        with parallelism_conf, self._editions.publish() as pending_version:
            df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{pending_version.path}/rows", compression="zstd"
            )
            new_entries = [
                [name.removeprefix(f"{_PARTITION_COLUMN}="), pending_version.name]
                for name in self._files.names_in(f"{pending_version.path}/rows")
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
            entries = kept_pieces + new_entries
            write_counts = self._additions()
            write_counts.update(partition for partition, _ in new_entries)
            uncompacted_entries = kept_pieces if is_gathered else entries
            manifest = {
                "schema": df.drop(_PARTITION_COLUMN).schema.jsonValue(),
                "layout": self._layout,
                "pieces": entries,
                "additions": {
                    partition: write_counts[partition]
                    for partition, _ in uncompacted_entries
                },
            }
            self._files.write_text(
                f"{pending_version.path}/{_MANIFEST_FILE}", json.dumps(manifest)
            )
