"""Tests for trade operators on boundary conditions and data skewed towards one pair."""

import random

from pyspark.sql import functions as F

from twintape.operators import trades
from twintape.operators.ranking import get_top_n_per_key

from tests.support import (
    BARS_SCHEMA,
    TRADES_SCHEMA,
    make_timestamp,
    make_df,
    collect_sorted_rows,
)


def make_trade_row(trade_id, ts, venue="anchor", price=1.0, key_name="AB"):
    return venue, key_name, trade_id, ts, price, 1.0, None


def test_tape_numbers_are_sequential_across_partitions(spark):
    rng = random.Random(5)
    rows = [
        make_trade_row(
            n,
            make_timestamp(1, seconds=rng.randrange(3)),
            rng.choice(["anchor", "target"]),
            key_name=key,
        )
        for n, key in enumerate(rng.choices("ABC", [1, 20, 1], k=3000))
    ]
    expected = []
    for key in "ABC":
        sorted_trades = sorted(
            (ts, venue, n) for venue, key_name, n, ts, *_ in rows if key_name == key
        )
        expected += [(n, tape_no) for tape_no, (*_, n) in enumerate(sorted_trades, 1)]

    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    tape_df = trades.add_tape_numbers(
        no_coalesce_session.createDataFrame(rows, TRADES_SCHEMA)
    )
    assert len(tape_df.inputFiles()) > 8
    assert collect_sorted_rows(tape_df, "trade_id", "tape_no") == sorted(expected)


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(5000).withColumn("key", F.col("id") < 10)
    top_n_df = get_top_n_per_key(df, ["key"], [F.desc("id")], 1500, "place")
    expected = [(n, 10 - n) for n in range(10)] + [
        (n, 5000 - n) for n in range(3500, 5000)
    ]
    assert collect_sorted_rows(top_n_df, "id", "place") == expected


def test_finds_id_gaps_within_and_across_blocks():
    block_size = 2**18
    ids = [-2, 0, 0, 1, 4, block_size - 1, block_size, 5 * block_size, 2**62]
    raw_trades_df = make_df(
        [make_trade_row(n, None if n == 4 else make_timestamp(1)) for n in ids],
        TRADES_SCHEMA,
    )
    assert collect_sorted_rows(
        trades.find_trade_id_gaps(raw_trades_df).drop("venue", "key_name")
    ) == [
        (-1, -1, 1, make_timestamp(1), make_timestamp(1)),
        (2, 3, 2, make_timestamp(1), None),
        (5, block_size - 2, block_size - 6, None, make_timestamp(1)),
        (
            block_size + 1,
            5 * block_size - 1,
            4 * block_size - 1,
            make_timestamp(1),
            make_timestamp(1),
        ),
        (
            5 * block_size + 1,
            2**62 - 1,
            2**62 - 5 * block_size - 1,
            make_timestamp(1),
            make_timestamp(1),
        ),
    ]


def test_anchor_asof_join_matches_brute_force_search():
    rng = random.Random(8)
    anchor_trades = [(rng.randrange(0, 6000, 10), n) for n in range(120)]
    target_trades = [(second, n) for n, second in enumerate(range(0, 6000, 5))] + [
        (600, -1)
    ]
    expected = []
    for second, n in target_trades:
        anchor_second, anchor_id = max(
            (trade for trade in anchor_trades if 0 <= second - trade[0] <= 60),
            default=(None, None),
        )
        expected.append(
            (
                n,
                anchor_id,
                None if anchor_second is None else 1000 * (second - anchor_second),
            )
        )

    input_dfs = (
        make_df(
            [
                make_trade_row(n, make_timestamp(1, seconds=second))
                for second, n in venue_trades
            ],
            TRADES_SCHEMA,
        )
        for venue_trades in (target_trades, anchor_trades * 2)
    )
    actual = collect_sorted_rows(
        trades.compare_with_anchor(*input_dfs, 60_000),
        "trade_id",
        "anchor_trade_id",
        "age_ms",
    )
    assert actual == sorted(expected)
    assert {0, 60_000, None} <= {age_ms for *_, age_ms in actual}


def test_assigns_trade_to_latest_bar_with_unaligned_start_times():
    volume_by_start_hour = {1: 2.0, 6: None, 8: 0.0}
    bars_df = make_df(
        [
            ("AB", make_timestamp(1, hours), 1.0, 2.0, 1.0, 1.0, volume)
            for hours, volume in volume_by_start_hour.items()
        ],
        BARS_SCHEMA,
    )
    trade_hours = [0.5, 1, 4.9, 5, 7.9, 8, 9, 12]
    executed_df = trades.filter_executed_trades(
        make_df(
            [
                make_trade_row(n, make_timestamp(1, hours), price=3.0)
                for n, hours in enumerate(trade_hours)
            ],
            TRADES_SCHEMA,
        )
    )
    actual_df = trades.check_against_bars(executed_df, bars_df)
    assert collect_sorted_rows(
        actual_df, "bar_start", "trades", "above_high", "volume_coverage"
    ) == [
        (make_timestamp(1, 1), 2, 2, 1.0),
        (make_timestamp(1, 6), 1, 1, None),
        (make_timestamp(1, 8), 2, 2, None),
    ]
