"""Reshape venues and price fields between wide and long formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.settings import (
    ANCHOR,
    PRICE_COLUMNS,
    TARGET,
    OHLCV_COLUMNS,
    VENUES,
    Venue,
)


def union_venues(anchor_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Union both venues' rows, adding `venue` as the first column."""
    anchor_df = anchor_df.select(F.lit(ANCHOR.name).alias("venue"), "*")
    target_df = target_df.select(F.lit(TARGET.name).alias("venue"), "*")
    return anchor_df.unionByName(target_df)


def add_venue_suffix(candles_df: DataFrame, venue: Venue) -> DataFrame:
    """Suffix the OHLCV columns with the venue name, e.g. open_anchor."""
    return candles_df.withColumnsRenamed(
        {name: f"{name}_{venue.name}" for name in OHLCV_COLUMNS}
    )


def unpivot_by_field(
    df: DataFrame, id_cols: Sequence[str], **col_patterns: str
) -> DataFrame:
    """Unpivot to one row per price `field`. Keywords map output columns to input patterns, e.g. `z="z_{}"`."""
    return _unpivot(df, id_cols, "field", PRICE_COLUMNS, col_patterns)


def unpivot_by_venue(
    df: DataFrame, id_cols: Sequence[str], **col_patterns: str
) -> DataFrame:
    """Unpivot to one row per `venue`. Keywords map output columns to input patterns, e.g. `close="close_{}"`."""
    return _unpivot(
        df, id_cols, "venue", [venue.name for venue in VENUES], col_patterns
    )


def _unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    labels: Sequence[str],
    col_patterns: Mapping[str, str],
) -> DataFrame:
    row_structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(
                F.col(pattern.format(label)).alias(name)
                for name, pattern in col_patterns.items()
            ),
        )
        for label in labels
    ]
    return df.select(*id_cols, F.inline(F.array(*row_structs)))
