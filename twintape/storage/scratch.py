"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Self

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twintape.session import setting, run_concurrently
from twintape.storage.files import NewFolder

# Shuffle files are not needed after materialization. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_KEYS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to the application's temporary directory.
    Spark deletes that directory when the session stops.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_folder(spark)}/twintape-output-{uuid.uuid4().hex}"
    )


class ScratchTables:
    """Temporary Parquet tables, deleted when dropped, when the `with` block exits, or when the application ends.

    Materializing a DataFrame truncates its lineage and protects it against executor loss. It also gives the
    planner accurate size statistics, so a later join broadcasts it only if it really is small.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, NewFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._folders)

    def store(
        self, rows: DataFrame, buckets: tuple[int, str] | None = None
    ) -> DataFrame:
        """Materialize `rows`. Pass `buckets` as (count, column) to avoid a shuffle when grouping by that column."""
        spark = rows.sparkSession
        table_name = f"twintape_scratch_{uuid.uuid4().hex}"
        folder = NewFolder(spark, f"{get_shared_folder(spark)}/{table_name}")
        folder.discard_at_exit()
        path = f"{folder.qualified()}/rows"
        with setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
            if buckets:
                rows.write.bucketBy(*buckets).saveAsTable(
                    table_name, format="parquet", path=path
                )
                materialized_df = spark.table(table_name)
                # The DataFrame retains its bucketing, and dropping the catalog entry leaves the files in place.
                spark.sql(f"DROP TABLE {table_name}")
            else:
                rows.write.parquet(path)
                materialized_df = spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized_df] = folder
        return materialized_df

    def supersede(
        self, old_df: DataFrame, rows: DataFrame, buckets: tuple[int, str] | None = None
    ) -> DataFrame:
        """Materialize `rows`, which may derive from `old_df`, and then drop `old_df`."""
        new_df = self.store(rows, buckets)
        self.drop(old_df)
        return new_df

    def drop(self, *dfs: DataFrame) -> None:
        """Delete the given scratch tables, which must have been created by this instance."""
        for df in dfs:
            self._folders.pop(df).discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table that is retained until the application ends."""
    return ScratchTables().store(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, so that none waits on another's straggler tasks."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block. Suitable for long-running streams."""
    with ScratchTables() as scratch:
        yield scratch.store(rows)


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame has few enough rows to broadcast."""
    return keys.count() <= _MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most a million rows; larger ones are shuffled."""
    return F.broadcast(keys) if is_broadcastable(keys) else keys
