"""Infer and cast numeric types for string columns. A column with any non-numeric value stays a string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.functions.columns import quoted_col
from twintape.functions.numbers import parse_integer, parse_number


def infer_types(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `inferred_type` of the strings in `value` for each group: 'bigint', 'double' or 'string'.

    Nulls are ignored. Also returns the value counts, the numeric range, and the lexicographically smallest
    non-numeric value as `bad_example`.
    """
    stats = (
        df.withColumn("number", parse_number("value"))
        .groupBy(*keys)
        .agg(
            F.count("value").alias("value_count"),
            (F.count("value") - F.count("number")).alias("non_numeric"),
            F.count(parse_integer("value")).alias("integers"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.min(F.when(F.isnull("number"), F.col("value"))).alias("bad_example"),
        )
    )
    is_numeric = (F.col("value_count") > 0) & (F.col("non_numeric") == 0)
    numeric_type = F.when(
        F.col("integers") == F.col("value_count"), "bigint"
    ).otherwise("double")
    return stats.select(
        *keys,
        F.when(is_numeric, numeric_type).otherwise("string").alias("inferred_type"),
        "value_count",
        "non_numeric",
        F.when(is_numeric, F.col("lowest")).alias("min_value"),
        F.when(is_numeric, F.col("highest")).alias("max_value"),
        "bad_example",
    )


def profile_string_columns(df: DataFrame, pair_col: str | None = None) -> DataFrame:
    """Run `infer_types` on each string column, identified by `column_name`.

    The 'table' `scope` covers all rows. If `pair_col` is set, the 'pair' scope profiles each of its values as a `pair_name`.
    """
    scopes = [F.struct(F.lit("table").alias("scope"), F.lit("").alias("pair_name"))]
    if pair_col:
        scopes.append(
            F.struct(
                F.lit("pair").alias("scope"),
                quoted_col(pair_col).cast("string").alias("pair_name"),
            )
        )
    column_structs = (
        F.struct(F.lit(name), quoted_col(name).alias("value"))
        for name in _get_string_columns(df)
    )
    unpivoted = df.select(
        F.inline(F.array(*scopes)),
        F.inline(
            F.array(*column_structs).cast(
                "array<struct<column_name: string, value: string>>"
            )
        ),
    )
    return infer_types(unpivoted, ["scope", "pair_name", "column_name"])


def coerce_columns(df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type, leaving other columns unchanged."""
    inferred_types = dict(
        profile_string_columns(df).select("column_name", "inferred_type").collect()
    )
    return df.withColumns(
        {name: quoted_col(name).cast(dtype) for name, dtype in inferred_types.items()}
    )


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
