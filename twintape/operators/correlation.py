"""Find trading pairs with correlated daily returns.

Correlations are computed over the days that two pairs share. The series are split into blocks, and each
task correlates two blocks using tiled matrix multiplication. Tasks emit only a spanning forest or the
top-k neighbours per series, so the full correlation matrix is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from twintape.operators.graphs import find_connected_components
from twintape.operators.market import daily_return
from twintape.operators.ranking import add_row_numbers, get_top_n_per_key
from twintape.operators.series_hashing import SeriesHasher
from twintape.settings import DEFAULT_SEED
from twintape.storage.scratch import materialize

# Variance below this fraction of the sum of squares is floating-point error, so the series is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12
# Correlations equal to this many decimal places are tied, regardless of which tile computed them.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class SearchConfig:
    """Minimum overlap and partitioning settings for a correlation search.

    Attributes:
        min_common_days: minimum number of shared days with a return required to compare two pairs.
        block_size: series per block. A task holds two blocks, and a series is shuffled once per block it is compared with.
        tile_size: dimension of the square matrices that a task uses to process its blocks.
    """

    min_common_days: int = 180
    block_size: int = 8192
    tile_size: int = 1024


@dataclass(frozen=True)
class LSHConfig:
    """Locality-sensitive hashing (LSH) settings, with a target `recall` for correlations of at least `strong`."""

    strong: float = 0.8
    recall: float = 0.95
    seed: int = DEFAULT_SEED


class _Tile(NamedTuple):
    """A submatrix of the correlations between two blocks. `rows` and `columns` index `names` and are sorted by name."""

    names: pa.ChunkedArray
    rows: np.ndarray
    columns: np.ndarray
    common_days: np.ndarray
    correlations: np.ndarray

    def transposed(self) -> "_Tile":
        return _Tile(
            self.names, self.columns, self.rows, self.common_days.T, self.correlations.T
        )


def find_correlated_groups(
    candles: DataFrame, min_correlation: float, config: SearchConfig
) -> DataFrame:
    """Return the smallest name and the size of each pair's connected component in the graph of strong correlations.

    The search is exact. Series with similar date ranges share blocks and tiles, and combinations with too little
    overlap are pruned. The cost is quadratic in the number of overlapping series.
    """

    def build_spanning_forest(key: tuple, series: pa.Table) -> pa.Table:
        roots = np.arange(len(series))
        for tile in _iter_correlation_tiles(key, series, config):
            rows, columns = np.nonzero(tile.correlations >= min_correlation)
            roots = _label_connected_components(
                len(series), roots[tile.rows[rows]], roots[tile.columns[columns]]
            )[roots]
        child_idx = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "one": series["key_name"].take(child_idx),
                "other": series["key_name"].take(roots[child_idx]),
            }
        )

    series = materialize(_build_return_series(candles))
    block_pairs = _block_by_span(
        series.filter(F.array_size("days") >= config.min_common_days), config
    )
    components = find_connected_components(
        block_pairs.applyInArrow(build_spanning_forest, "one string, other string")
    )
    components = components.toDF("key_name", "group_key")
    components_with_size = components.join(
        materialize(components.groupBy("group_key").count()), "group_key"
    )
    return series.join(components_with_size, "key_name", "left").selectExpr(
        "key_name",
        "coalesce(group_key, key_name) AS group_key",
        "coalesce(count, 1L) AS group_size",
    )


def find_nearest_neighbours(
    candles: DataFrame,
    k: int,
    config: SearchConfig,
    lsh_config: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Return each pair's `k` most correlated neighbours in its LSH buckets, with exact common days and correlation."""

    def find_top_k_candidates(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_correlation_tiles(
            key, pa.Table.from_batches(batches), config
        ):
            for oriented_tile in (
                [tile]
                if np.array_equal(tile.rows, tile.columns)
                else [tile, tile.transposed()]
            ):
                yield from _top_k_per_row(oriented_tile, k).to_batches()

    series = materialize(
        _build_return_series(candles).filter(
            F.array_size("days") >= config.min_common_days
        )
    )
    schema = (
        "key_name string, other_key_name string, common_days bigint, correlation double"
    )
    candidates = (
        _block_by_hash(series, config, lsh_config)
        .applyInArrow(find_top_k_candidates, schema)
        .groupBy("key_name", "other_key_name", "common_days")
        .agg(F.max("correlation").alias("correlation"))
    )
    order_by = [F.round("correlation", _TIE_DECIMALS).desc(), F.asc("other_key_name")]
    return get_top_n_per_key(candidates, ["key_name"], order_by, k, "place").drop(
        "place"
    )


def _build_return_series(candles: DataFrame) -> DataFrame:
    """Return one row per pair with its date range and the arrays `days` (since the epoch) and `returns`."""
    point = F.when(
        F.isnotnull("value"), F.struct(F.unix_date("day").alias("day"), "value")
    )
    return (
        candles.withColumn("value", daily_return("close"))
        .groupBy("key_name")
        .agg(F.collect_list(point).alias("points"))
        .selectExpr("key_name", "points.day AS days", "points.value AS returns")
        .withColumns(
            {"first_day": F.array_min("days"), "last_day": F.array_max("days")}
        )
    )


def _block_by_span(series: DataFrame, config: SearchConfig) -> GroupedData:
    """Split the series into blocks by date range midpoint, and pair the blocks with sufficient overlap."""
    spans = series.selectExpr(
        "key_name",
        "first_day",
        "last_day",
        "first_day + last_day AS middle",
        "0 AS bucket",
    )
    block_id = F.floor((F.col("place") - 1) / config.block_size)
    assignments = add_row_numbers(
        spans, ["bucket"], ["middle", "key_name"], "place"
    ).withColumn("block", block_id)
    block_ranges = (
        assignments.groupBy("block")
        .agg(F.min("first_day"), F.max("last_day"))
        .collect()
    )
    blocks = F.lit([list(row) for row in block_ranges]).cast("array<array<bigint>>")

    def has_min_overlap(block: Column) -> Column:
        return (
            F.least("last_day", block[2]) - F.greatest("first_day", block[1]) + 1
            >= config.min_common_days
        )

    blocked_series = series.join(
        assignments.select("key_name", "bucket", "block"), "key_name"
    )
    return _group_block_pairs(
        blocked_series,
        F.transform(F.filter(blocks, has_min_overlap), lambda block: block[0]),
    )


def _block_by_hash(
    series: DataFrame, config: SearchConfig, lsh_config: LSHConfig
) -> GroupedData:
    """Assign each series to its LSH buckets, splitting oversized buckets into multiple blocks."""
    hasher = SeriesHasher(
        series.count(),
        config.min_common_days,
        lsh_config.strong,
        lsh_config.recall,
        lsh_config.seed,
    )

    @F.arrow_udf("array<bigint>")
    def compute_buckets(
        key_hashes: pa.Array, days: pa.Array, returns: pa.Array
    ) -> pa.Array:
        arrays = (column.to_numpy(zero_copy_only=False) for column in (days, returns))
        return pa.array(
            map(hasher.buckets, key_hashes.to_pylist(), *arrays), pa.list_(pa.int64())
        )

    hashed = materialize(
        series.withColumn(
            "buckets", compute_buckets(F.xxhash64("key_name"), "days", "returns")
        )
    )
    bucketed = hashed.withColumn("bucket", F.explode("buckets")).drop("buckets")
    shared_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    block_counts = materialize(
        shared_buckets.select(
            "bucket", F.ceil(F.col("count") / config.block_size).alias("blocks")
        )
    )
    bucketed = bucketed.join(block_counts, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("key_name"), "blocks")
    )
    return _group_block_pairs(bucketed, F.sequence(F.lit(0), F.col("blocks") - 1))


def _group_block_pairs(series: DataFrame, partner_blocks: Column) -> GroupedData:
    """Replicate each series for each of its `partner_blocks`, then group by `bucket` and unordered block pair."""
    return (
        series.withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {
                "row_block": F.least("block", "partner"),
                "column_block": F.greatest("block", "partner"),
            }
        )
        .groupBy("bucket", "row_block", "column_block")
    )


def _iter_correlation_tiles(
    key: tuple, series: pa.Table, config: SearchConfig
) -> Iterator[_Tile]:
    """Yield the correlation tiles for a block pair, skipping tiles with too few overlapping days."""
    series = series.combine_chunks()
    starts, ends, block_ids = (
        series[name].to_numpy() for name in ("first_day", "last_day", "block")
    )
    midpoint_order = np.argsort(starts + ends)
    name_ranks = pc.rank(series["key_name"]).to_numpy()

    def split_block(block_id: pa.Scalar) -> list[np.ndarray]:
        indices = midpoint_order[block_ids[midpoint_order] == block_id.as_py()]
        chunks = (
            indices[offset : offset + config.tile_size]
            for offset in range(0, len(indices), config.tile_size)
        )
        return [chunk[np.argsort(name_ranks[chunk])] for chunk in chunks]

    _, left, right = key
    chunk_pairs = (
        combinations_with_replacement(split_block(left), 2)
        if left == right
        else product(split_block(left), split_block(right))
    )
    for rows, columns in chunk_pairs:
        overlap = (
            min(ends[rows].max(), ends[columns].max())
            - max(starts[rows].min(), starts[columns].min())
            + 1
        )
        if overlap >= config.min_common_days:
            yield _correlate(series, rows, columns, config.min_common_days)


def _correlate(
    series: pa.Table, rows: np.ndarray, columns: np.ndarray, min_common_days: int
) -> _Tile:
    """Compute Pearson correlations over common days, using -inf where two series can't be compared."""
    tile_series = series.select(["days", "returns"]).take(np.append(rows, columns))
    unique_days, day_idx = np.unique(
        pc.list_flatten(tile_series["days"]).to_numpy(), return_inverse=True
    )
    series_idx = pc.list_parent_indices(tile_series["days"]).to_numpy()
    mask, values = np.zeros((2, len(tile_series), len(unique_days)))
    mask[series_idx, day_idx], values[series_idx, day_idx] = (
        1,
        pc.list_flatten(tile_series["returns"]).to_numpy(),
    )
    values -= mask * (values.sum(axis=1) / mask.sum(axis=1))[:, None]

    num_rows = len(rows)
    x = values[:num_rows]
    y = values[num_rows:].T
    has_x = mask[:num_rows]
    has_y = mask[num_rows:].T
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_xx = x**2 @ has_y
    sum_yy = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_xx - sum_x**2 / n
        sum_sq_dev_y = sum_yy - sum_y**2 / n
        correlations = np.clip(
            (x @ y - sum_x * sum_y / n) / np.sqrt(sum_sq_dev_x * sum_sq_dev_y), -1, 1
        )
    has_variance = (sum_sq_dev_x > _ZERO_VARIANCE_TOLERANCE * sum_xx) & (
        sum_sq_dev_y > _ZERO_VARIANCE_TOLERANCE * sum_yy
    )
    is_comparable = has_variance & (n >= min_common_days) & (rows[:, None] != columns)
    return _Tile(
        series["key_name"],
        rows,
        columns,
        n,
        np.where(is_comparable, correlations, -np.inf),
    )


def _top_k_per_row(tile: _Tile, k: int) -> pa.Table:
    """Return the `k` highest correlations per row. Columns are sorted by name, so a stable sort breaks ties by name."""
    top_k_idx = np.argsort(
        -tile.correlations.round(_TIE_DECIMALS), axis=1, kind="stable"
    )[:, :k]
    rows, ranks = np.nonzero(
        np.isfinite(np.take_along_axis(tile.correlations, top_k_idx, axis=1))
    )
    columns = top_k_idx[rows, ranks]
    return pa.table(
        {
            "key_name": tile.names.take(tile.rows[rows]),
            "other_key_name": tile.names.take(tile.columns[columns]),
            "common_days": tile.common_days[rows, columns].astype(np.int64),
            "correlation": tile.correlations[rows, columns],
        }
    )


def _label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes-1 with the smallest node in their component, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
