"""Tests that queries match their reference SQL on empty tables and on unusually dirty, skewed data."""

import duckdb
import pytest

from twintape import plans
from twintape.sources.tables import SCHEMAS

from tests.support import assert_same_rows, run_reference_sql, write_input_file

QUERIES = [
    plans.bar_revisions,
    plans.resample_aligned,
    plans.repair_audit,
    plans.trailing_deviation_flags,
    plans.iterative_outlier_peeling,
    plans.threshold_sweep,
    plans.consolidated_candles,
    plans.venue_return_regression,
    plans.trade_tape,
    plans.latest_trades,
    plans.trades_against_candles,
    plans.cross_venue_trade_deviation,
]
MODELS = [
    plans.bad_bar_classifier,
    plans.next_day_range_forecast,
    plans.pair_quality_clusters,
    plans.market_factor,
    plans.unsupervised_candle_anomalies,
]

EDGE_CASE_NUMBERS = [
    "-{}",
    "0",
    "'-0.0'::DOUBLE",
    "'inf'::DOUBLE",
    "'nan'::DOUBLE",
    "{} * 1e9",
    "NULL",
]
EDGE_CASE_STRINGS = [
    "'-' || {}",
    "'+' || {}",
    "{} || '  '",
    "'-0'",
    "'1e999'",
    "'.5'",
    "NULL",
]
EDGE_CASE_TIMESTAMPS = ["-5", "9223372036854775807", "{} + 1", "{} + 7200000"]


def build_corruption_sql(key_columns, **replacements):
    """Build SQL that injects each edge-case value into about 1 in 200 rows, consistently across duplicates."""
    cases = []
    for column, values in replacements.items():
        branches = " ".join(
            f"WHEN {n} THEN {value.format(column)}" for n, value in enumerate(values)
        )
        cases.append(
            f"CASE hash({key_columns}, '{column}') % 200 {branches} ELSE {column} END AS {column}"
        )
    return f"SELECT * REPLACE ({', '.join(cases)}) FROM sound"


# Synthetic corruption: edge-case values, hot keys (one bar and one millisecond that each hold a third of
# their table's rows), and pages with trailing text or an unknown venue.
CORRUPTION_SQL = {
    "anchor_bars": build_corruption_sql(
        "bar_id",
        open=EDGE_CASE_NUMBERS,
        close=EDGE_CASE_NUMBERS,
        volume=EDGE_CASE_NUMBERS,
        time_ms=EDGE_CASE_TIMESTAMPS,
    )
    + " UNION ALL SELECT -n, 'ORBQ/VELD', n % 5, 1700510400000, n % 3, 2, 1, 1, n FROM range(1, 1200) t(n)",
    "target_bars": build_corruption_sql(
        "bar_id", open=EDGE_CASE_STRINGS, low=EDGE_CASE_STRINGS, close=EDGE_CASE_STRINGS
    ),
    "anchor_trades": build_corruption_sql(
        "key_name, trade_id",
        price=EDGE_CASE_NUMBERS,
        qty=EDGE_CASE_NUMBERS,
        time_ms=EDGE_CASE_TIMESTAMPS,
    )
    + " UNION ALL SELECT -n, 'ORBQVELD', n % 9, 1, 1, 1701000000000, true, true FROM range(1, 1900) t(n)",
    "target_trades": build_corruption_sql("key_name, trade_id", price=EDGE_CASE_NUMBERS)
    + " UNION ALL SELECT -n, 'ORBQVELD', '2023-11-26T12:00:00.000Z', 1, 1, 'Buy' FROM range(1, 300) t(n)",
    "candle_pages": "FROM sound UNION ALL SELECT * REPLACE (-page_id AS page_id, body || ' x' AS body) FROM sound",
    "trade_pages": "FROM sound UNION ALL SELECT * REPLACE (-page_id AS page_id, 'Anchor' AS venue) FROM sound",
}


@pytest.fixture(scope="module")
def folders(tiny, tmp_path_factory):
    dirty_dir, empty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("rough", "empty")
    )
    for table in SCHEMAS:
        source = duckdb.read_parquet(f"{tiny}/{table}.parquet")
        shuffled = source.query(
            "sound",
            f"SELECT * FROM ({CORRUPTION_SQL.get(table, 'FROM sound')}) r ORDER BY hash(r)",
        )
        write_input_file(
            dirty_dir,
            table,
            shuffled.to_arrow_table().cast(source.to_arrow_table().schema),
        )
        write_input_file(empty_dir, table, [])
    return {"rough": dirty_dir, "empty": empty_dir}


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("market", ["rough", "empty"])
def test_query_matches_reference_sql(spark, folders, market, query):
    assert_same_rows(
        query(spark, folders[market]),
        run_reference_sql(query.__name__, folders[market]),
    )


@pytest.mark.parametrize("model", MODELS)
def test_model_returns_no_rows_for_empty_input(spark, folders, model):
    assert model(spark, folders["empty"]).isEmpty()
