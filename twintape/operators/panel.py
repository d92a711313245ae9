"""Pivot daily candles for selected pairs to and from a wide-format panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.settings import PAIRED_OHLCV_COLUMNS


def pivot_panel(candles_df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Pivot to one row per day, keeping days on which every pair has a row, even one with null prices.

    The first pair's ten OHLCV columns are suffixed _1, the second's _2, and so on.
    """
    ohlcv_struct = F.struct(*PAIRED_OHLCV_COLUMNS)
    indices = range(1, len(key_names) + 1)
    pair_aggs = [
        F.first(
            F.when(F.col("key_name") == key_name, ohlcv_struct), ignorenulls=True
        ).alias(f"pair_{i}")
        for i, key_name in zip(indices, key_names, strict=True)
    ]
    pivoted_df = (
        candles_df.filter(F.col("key_name").isin(*key_names))
        .groupBy("day")
        .agg(*pair_aggs)
        .dropna()
    )
    return pivoted_df.selectExpr(
        "day",
        *(
            f"pair_{i}.{name} AS {name}_{i}"
            for i in indices
            for name in PAIRED_OHLCV_COLUMNS
        ),
    )


def label_pairs(panel_df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Insert each pair's name before its OHLCV columns, as key_name_1, key_name_2 and so on."""
    columns = []
    for i, key_name in enumerate(key_names, 1):
        columns += [
            F.lit(key_name).alias(f"key_name_{i}"),
            *(f"{name}_{i}" for name in PAIRED_OHLCV_COLUMNS),
        ]
    return panel_df.select("day", *columns)


def unpivot_panel(panel_df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Unpivot the panel to one row per day and pair. The inverse of `pivot_panel`."""
    pair_structs = [
        F.struct(
            F.lit(key_name).alias("key_name"),
            *(F.col(f"{name}_{i}").alias(name) for name in PAIRED_OHLCV_COLUMNS),
        )
        for i, key_name in enumerate(key_names, 1)
    ]
    return panel_df.select("day", F.inline(F.array(*pair_structs)))
