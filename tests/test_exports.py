"""CSV export contents and the published output after a failure or rerun."""

import csv
import re
from pathlib import Path

import pytest

from twintape import plans
from twintape.operators.panel import unpivot_panel, pivot_panel
from twintape.storage import csv_files

from tests.support import (
    ALIGNED_SCHEMA,
    SimulatedFailure,
    make_timestamp,
    make_catalogue_row,
    epoch_ms,
    run_reference_sql,
    make_df,
    iso,
    write_input_file,
    make_page_row,
    collect_sorted_rows,
    make_constant_history,
)

# These names are synthetic test data.
EDGE_CASE_NAMES = [
    " a",
    "a ",
    'q"uo,te',
    "back\\",
    "two\nlines",
    "币",
    "1e5",
    "007",
    "a=b%20*",
    "#x",
    "Case",
    "CASE",
    "",
]


def read_lines(directory):
    [csv_file] = Path(directory).glob("*.csv")
    return csv_file.read_text().splitlines()


def test_panel_requires_a_row_from_every_pair_but_allows_null_prices(spark, out):
    first_pair_rows = make_constant_history(
        "a.b", 3, open_anchor={2: None, 3: 1e-8}, volume_target={3: 12345678.5}
    )
    second_pair_rows = make_constant_history("A.B", 3)[1:]
    csv_files.write_panel(
        pivot_panel(
            make_df(first_pair_rows + second_pair_rows, ALIGNED_SCHEMA), ["a.b", "A.B"]
        ),
        ["a.b", "A.B"],
        out,
    )

    header, *data_rows = (line.split(",") for line in read_lines(out))
    assert header[:3] == ["DateTime", "Open_anchor_a.b", "Hight_anchor_a.b"]
    assert header[10:12] == ["Volume_target_a.b", "Open_anchor_A.B"]
    assert [(row[0], row[1], row[10]) for row in data_rows] == [
        ("2023-01-02", "", "1.00000000"),
        ("2023-01-03", "0.00000001", "12345678.50000000"),
    ]
    round_trip_df = unpivot_panel(csv_files.read_panel(spark, out, 2), ["a.b", "A.B"])
    assert (
        collect_sorted_rows(
            round_trip_df, "key_name", "day", *round_trip_df.columns[2:]
        )
        == second_pair_rows + first_pair_rows[1:]
    )


def test_pair_export_preserves_edge_case_names(spark, landing):
    pages = [
        make_catalogue_row(1, "anchor", 1, EDGE_CASE_NAMES),
        make_catalogue_row(2, "target", 1, EDGE_CASE_NAMES),
    ]
    write_input_file(landing, "catalogue_pages", pages)
    assert collect_sorted_rows(plans.common_pairs_export(spark, landing)) == [
        (name,) * 3 for name in sorted(EDGE_CASE_NAMES)
    ]


def test_partition_paths_preserve_edge_case_names(spark, landing):
    trades = (
        [{"trade_id": "1", "timestamp": iso(make_timestamp(1)), "side": name}]
        for name in EDGE_CASE_NAMES
    )
    write_input_file(
        landing,
        "trade_pages",
        [
            make_page_row(n, "target", EDGE_CASE_NAMES[n], 0, body)
            for n, body in enumerate(trades)
        ],
    )
    actual = collect_sorted_rows(
        plans.target_trades_export(spark, landing), "key_name", "side"
    )
    assert actual == [(name, name or None) for name in sorted(EDGE_CASE_NAMES)]


def test_trade_exports_contain_latest_trades_in_venue_format(spark, landing, out):
    time_ms = epoch_ms(make_timestamp(1))
    time_iso = iso(make_timestamp(1))
    anchor_trades = [
        {"id": n, "price": "1e-8", "qty": "n/a", "time": time_ms, "isBuyerMaker": False}
        for n in range(1005)
    ]
    target_trades = [
        {"timestamp": time_iso, "trade_id": str(n), "price": "2", "side": "BUY"}
        for n in range(105)
    ]
    write_input_file(
        landing,
        "trade_pages",
        [
            make_page_row(1, "anchor", "AB", 0, anchor_trades),
            make_page_row(2, "target", "A-B", 0, target_trades),
        ],
    )
    plans.anchor_trades_export(spark, landing, out)
    plans.target_trades_export(spark, landing, out)
    assert read_lines(f"{out}/anchor_trades/v000001/csv/key_name=AB") == [
        "id,price,qty,quoteQty,time,isBuyerMaker,isBestMatch",
        *(f"{n},0.00000001,,,{time_ms},false," for n in range(5, 1005)),
    ]
    assert read_lines(f"{out}/target_trades/v000001/csv/key_name=AB") == [
        "timestamp,trade_id,price,size,side",
        *(f"{time_iso},{n},2.00000000,,BUY" for n in range(104, 4, -1)),
    ]


def test_history_export_spans_both_venues_and_drops_last_two_days(spark, landing, out):
    write_input_file(
        landing,
        "catalogue_pages",
        [
            make_catalogue_row(1, "anchor", 1, ["A/B"]),
            make_catalogue_row(2, "target", 1, ["A-B"]),
        ],
    )
    anchor_page = make_page_row(
        1, "anchor", "A/B", 0, [[epoch_ms(make_timestamp(1, 16)), 1, 2, 0.5, 1.5, 9]]
    )
    target_page = make_page_row(
        2,
        "target",
        "A-B",
        0,
        [
            [iso(ts), 3, 3, 3, 3, 1]
            for ts in (
                make_timestamp(3, 16),
                make_timestamp(3, 8),
                make_timestamp(5, 16),
            )
        ],
    )
    write_input_file(landing, "candle_pages", [anchor_page, target_page])
    plans.full_history_export(spark, landing, out)
    assert read_lines(f"{out}/histories/v000001/csv/target_name=A-B") == [
        "DateTime;Open_anchor;Hight_anchor;Low_anchor;Close_anchor;Volume_anchor;"
        "Open_target;Hight_target;Low_target;Close_target;Volume_target",
        "2023-01-01;1.0;2.0;0.5;1.5;9.0;;;;;0.0",
        "2023-01-02;;;;;0.0;;;;;0.0",
        "2023-01-03;;;;;0.0;3.0;3.0;3.0;3.0;2.0",
    ]


def test_failed_reconciliation_publishes_nothing_and_rerun_publishes_all_outputs(
    spark, small, out, stop_before
):
    stop_before("reconciliation/v000001")
    with pytest.raises(SimulatedFailure):
        plans.reconciled_panel(spark, small, out)
    assert list(Path(out, "reconciliation").iterdir()) == []

    sampled_pairs = {
        name
        for (name,) in collect_sorted_rows(
            plans.reconciled_panel(spark, small, out), "key_name"
        )
    }
    [version_dir] = Path(out, "reconciliation").iterdir()
    assert len(read_lines(version_dir / "pairs")) == 1 + len(
        run_reference_sql("common_pairs_export", small)
    )
    panel_lines = read_lines(version_dir / "panel")[1:]
    assert panel_lines == sorted(panel_lines)
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d(,(\d+\.\d{8})?){30}", line)
        for line in panel_lines
    )
    for venue, id_column in {"anchor": "id", "target": "trade_id"}.items():
        actual = [
            (partition_dir.name.removeprefix("key_name="), int(row[id_column]))
            for partition_dir in (version_dir / f"{venue}_trades").glob("key_name=*")
            for row in csv.DictReader(read_lines(partition_dir))
        ]
        trades = run_reference_sql(f"{venue}_trades_export", small).to_pylist()
        expected = [
            (row["key_name"], row["trade_id"])
            for row in trades
            if row["key_name"] in sampled_pairs
        ]
        assert actual and sorted(actual) == sorted(expected)
