"""CSV export layouts, each with a writer and a matching reader."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twintape.functions.columns import quoted_col
from twintape.functions.numbers import format_amount, round_amount
from twintape.session import setting
from twintape.settings import (
    ANCHOR,
    PAIRED_OHLCV_COLUMNS,
    TARGET,
    TRADE_BLOCK_BITS,
    VENUES,
    Venue,
)


class _Field(NamedTuple):
    heading: str
    column: str
    kind: str


# Downstream consumers of the candle files expect these headers, including the misspelled 'Hight'.
_DATE_HEADER = "DateTime"
_VALUE_HEADERS = ("Open", "Hight", "Low", "Close", "Volume")
_PAIRED_HEADERS = [
    f"{header}_{venue.name}" for venue in VENUES for header in _VALUE_HEADERS
]

_PAIR_NAME_COLUMNS = ("anchor_name", "key_name", "target_name")

_HISTORY_LAYOUT = (
    _Field(_DATE_HEADER, "day", "date"),
    *(
        _Field(header, name, "double")
        for header, name in zip(_PAIRED_HEADERS, PAIRED_OHLCV_COLUMNS, strict=True)
    ),
)

# Trade files keep the field names of each venue's responses.
_TRADE_LAYOUTS = {
    ANCHOR: (
        _Field("id", "trade_id", "bigint"),
        _Field("price", "price", "double"),
        _Field("qty", "qty", "double"),
        _Field("quoteQty", "quote_qty", "double"),
        _Field("time", "time_ms", "bigint"),
        _Field("isBuyerMaker", "is_buyer_maker", "boolean"),
        _Field("isBestMatch", "is_best_match", "boolean"),
    ),
    TARGET: (
        _Field("timestamp", "time_iso", "string"),
        _Field("trade_id", "trade_id", "bigint"),
        _Field("price", "price", "double"),
        _Field("size", "size", "double"),
        _Field("side", "side", "string"),
    ),
}

# RFC 4180 quoting with no trimming, since whitespace in names is significant. Readers fail on a layout mismatch.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write the pair list, sorted by name."""
    pairs.select(*_PAIR_NAME_COLUMNS).orderBy(*_PAIR_NAME_COLUMNS).write.options(
        **_CSV_OPTIONS
    ).csv(path, header=True)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a pair list written by `write_pairs`."""
    schema = ", ".join(f"{name} string" for name in _PAIR_NAME_COLUMNS)
    return spark.read.options(**_CSV_OPTIONS).csv(path, schema, header=True).fillna("")


def write_panel(panel: DataFrame, key_names: Sequence[str], path: str) -> None:
    """Write a wide panel as a single file sorted by day. It has one row per day, so one task is enough."""
    headers = [
        _DATE_HEADER,
        *(
            f"{header}_{key_name}"
            for key_name in key_names
            for header in _PAIRED_HEADERS
        ),
    ]
    # Write the header as a data row, because Spark rejects column names that differ only in case.
    header_df = panel.sparkSession.range(1).select(
        F.lit(None).cast("date"), *map(F.lit, headers)
    )
    amounts = [format_amount(name).alias(name) for name in panel.columns[1:]]
    csv_df = panel.select(
        "day", F.col("day").cast("string").alias("date"), *amounts
    ).union(header_df)
    csv_df.repartition(1).sortWithinPartitions(F.asc_nulls_first("day")).drop(
        "day"
    ).write.options(**_CSV_OPTIONS).csv(path)


def read_panel(spark: SparkSession, path: str, pair_count: int) -> DataFrame:
    """Read a wide panel written by `write_panel`."""
    names = [
        f"{name}_{pair_index}"
        for pair_index in range(1, pair_count + 1)
        for name in PAIRED_OHLCV_COLUMNS
    ]
    csv_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, ", ".join(f"{name} string" for name in ("day", *names))
    )
    data_df = csv_df.filter(F.col("day") != _DATE_HEADER)
    return data_df.selectExpr(
        "try_cast(day AS date) AS day",
        *(f"try_cast({name} AS double) AS {name}" for name in names),
    )


def write_trades(trades: DataFrame, venue: Venue, path: str) -> None:
    """Write a venue's latest trades as one file per key_name, in the venue's native sort order."""
    layout = _TRADE_LAYOUTS[venue]
    amounts = {
        field.column: format_amount(field.column)
        for field in layout
        if field.kind == "double"
    }
    order = F.desc("recency") if venue == ANCHOR else F.asc("recency")
    _write_partitioned_csv(
        _repartition_and_sort(trades, "key_name", order).withColumns(amounts),
        "key_name",
        layout,
        path,
        ",",
    )


def read_trades(spark: SparkSession, venue: Venue, path: str) -> DataFrame:
    """Read a venue's trade files written by `write_trades`."""
    return _read_partitioned_csv(spark, "key_name", _TRADE_LAYOUTS[venue], path, ",")


def write_declared_trades(trades: DataFrame, id_field: str, path: str) -> None:
    """Write trades of any schema, partitioned by key_name and sorted by id. High-volume pairs span several files."""
    num_partitions = trades.sparkSession.sparkContext.defaultParallelism
    repartitioned = trades.repartition(
        num_partitions, "key_name", F.shiftright(id_field, TRADE_BLOCK_BITS)
    )
    csv_df = repartitioned.sortWithinPartitions("key_name", id_field)
    double_columns = (name for name, dtype in csv_df.dtypes if dtype == "double")
    csv_df = csv_df.withColumns(
        {name: format_amount(round_amount(quoted_col(name))) for name in double_columns}
    )
    csv_df.write.partitionBy("key_name").options(**_CSV_OPTIONS).csv(path, header=True)


def read_declared_trades(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read trades written by `write_declared_trades`, using the given schema."""
    return _read_csv_folders(spark, schema, path, ",").fillna({"key_name": ""})


def write_histories(candles: DataFrame, path: str) -> None:
    """Write paired daily candles as one semicolon-separated file per target_name, sorted by day."""
    _write_partitioned_csv(
        _repartition_and_sort(candles, "target_name", F.asc("day")),
        "target_name",
        _HISTORY_LAYOUT,
        path,
        ";",
    )


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read history files written by `write_histories`."""
    return _read_partitioned_csv(spark, "target_name", _HISTORY_LAYOUT, path, ";")


def _repartition_and_sort(
    df: DataFrame, partition_col: str, order: Column
) -> DataFrame:
    # Opening many small files dominates the cost, so the partition count must not depend on data size.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions, partition_col).sortWithinPartitions(
        partition_col, order
    )


def _write_partitioned_csv(
    df: DataFrame,
    partition_col: str,
    layout: Sequence[_Field],
    path: str,
    separator: str,
) -> None:
    csv_df = df.selectExpr(
        partition_col, *(f"{field.column} AS {field.heading}" for field in layout)
    )
    csv_df.write.partitionBy(partition_col).options(**_CSV_OPTIONS).csv(
        path, sep=separator, header=True
    )


def _read_partitioned_csv(
    spark: SparkSession,
    partition_col: str,
    layout: Sequence[_Field],
    path: str,
    separator: str,
) -> DataFrame:
    schema = ", ".join(
        [
            *(f"{field.heading} {field.kind}" for field in layout),
            f"{partition_col} string",
        ]
    )
    csv_df = _read_csv_folders(spark, schema, path, separator)
    return csv_df.fillna({partition_col: ""}).selectExpr(
        partition_col, *(f"{field.heading} AS {field.column}" for field in layout)
    )


def _read_csv_folders(
    spark: SparkSession, schema: StructType | str, path: str, separator: str
) -> DataFrame:
    # By default Spark would launch a task per partition directory just to list a single file.
    parallelism = spark.sparkContext.defaultParallelism
    with setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        return spark.read.options(**_CSV_OPTIONS).csv(
            path, schema, sep=separator, header=True
        )
