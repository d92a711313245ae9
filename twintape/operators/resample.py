"""Resample candles to longer periods and fill in missing periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twintape.functions.candles import candle_aggregates
from twintape.functions.times import date_of, start_of_day, session_day
from twintape.settings import DEFAULT_RULES, VENUES, Rules

# SQL expressions per frequency: the start date of the period containing `ts`, and the interval between periods.
_PERIOD_EXPRESSIONS = {
    "day": ("date(ts)", "make_interval(0, 0, 0, 1)"),
    "week": ("trunc(date(ts), 'week')", "make_interval(0, 0, 1)"),
    "month": ("trunc(date(ts), 'month')", "make_interval(0, 1)"),
}


def aggregate_session_candles(
    bars_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate bars into one candle per pair and session day, with a midnight `ts` and a `bars` count."""
    session = start_of_day(session_day("ts", rules.session_hour)).alias("session")
    candles_df = bars_df.groupBy("key_name", session).agg(
        *candle_aggregates(), F.count("*").alias("bars")
    )
    return candles_df.withColumnRenamed("session", "ts")


def to_date_keyed(candles_df: DataFrame) -> DataFrame:
    """Keep candles timestamped exactly at midnight and replace `ts` with the date column `day`."""
    day = date_of("ts")
    return (
        candles_df.filter(F.col("ts") == start_of_day(day))
        .withColumn("ts", day)
        .withColumnRenamed("ts", "day")
    )


def to_timestamp_keyed(candles_df: DataFrame) -> DataFrame:
    """Replace the `day` column of daily candles with the midnight timestamp `ts`."""
    return candles_df.withColumn("day", start_of_day("day")).withColumnRenamed(
        "day", "ts"
    )


def fill_missing_days(sessions_df: DataFrame) -> DataFrame:
    """Gap-fill session candles between each pair's first and last `day`. Added rows have null prices."""
    return fill_missing_periods(
        to_date_keyed(sessions_df),
        ["key_name"],
        "day",
        F.expr(_PERIOD_EXPRESSIONS["day"][1]),
        ["volume", "bars"],
    )


def fill_missing_periods(
    candles_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    step: Column,
    zero_fill_cols: Sequence[str],
) -> DataFrame:
    """Add a row for each missing period between a key's rows, with 0 in `zero_fill_cols` and null elsewhere."""
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    ranges_df = candles_df.withColumn(
        "until", F.coalesce(F.date_sub(next_period, 1), period_col)
    )
    exploded_df = ranges_df.select(
        "*", F.posexplode(F.sequence(period_col, "until", step)).alias("steps", "start")
    )
    is_original = F.col("steps") == 0
    fill_exprs = {
        name: F.when(is_original, F.col(name)).otherwise(
            0 if name in zero_fill_cols else None
        )
        for name in candles_df.columns
        if name not in (*keys, period_col)
    }
    return exploded_df.withColumns({**fill_exprs, period_col: F.col("start")}).select(
        *candles_df.columns
    )


def resample_paired(paired_df: DataFrame, freqs: Sequence[str]) -> DataFrame:
    """Resample and gap-fill both venues' candles at each frequency: 'day', 'week' (from Monday) or 'month'."""
    periods_sql = ", ".join(
        f"struct('{freq}' AS width, {_PERIOD_EXPRESSIONS[freq][0]} AS period_start)"
        for freq in freqs
    )
    steps_sql = " ".join(
        f"WHEN '{freq}' THEN {_PERIOD_EXPRESSIONS[freq][1]}" for freq in freqs
    )
    candles_df = (
        paired_df.selectExpr("*", f"inline(array({periods_sql}))")
        .groupBy("key_name", "width", "period_start")
        .agg(
            *(
                agg_expr
                for venue in VENUES
                for agg_expr in candle_aggregates(f"_{venue.name}")
            )
        )
    )
    volume_cols = [f"volume_{venue.name}" for venue in VENUES]
    return fill_missing_periods(
        candles_df,
        ["key_name", "width"],
        "period_start",
        F.expr(f"CASE width {steps_sql} END"),
        volume_cols,
    )


def trim_head(candles_df: DataFrame, num_rows: int) -> DataFrame:
    """Drop each pair's earliest `num_rows` rows."""
    return _skip_rows(candles_df, F.asc("day"), num_rows)


def trim_tail(candles_df: DataFrame, num_rows: int) -> DataFrame:
    """Drop each pair's latest `num_rows` rows."""
    return _skip_rows(candles_df, F.desc("day"), num_rows)


def _skip_rows(candles_df: DataFrame, order_by: Column, num_rows: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("key_name").orderBy(order_by))
    return (
        candles_df.withColumn("position", row_number)
        .filter(F.col("position") > num_rows)
        .drop("position")
    )
