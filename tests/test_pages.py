"""Parsing of API responses in the landing directory. The malformed bodies here are synthetic test data."""

import os
from pathlib import Path
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest

from twintape import plans
from twintape.operators.coercion import coerce_columns, profile_string_columns
from twintape.settings import ANCHOR
from twintape.sources.pages import check_pages
from twintape.sources.quarantine import get_quarantine_table
from twintape.storage.editions import VersionedOutput

from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_catalogue_row,
    day,
    epoch_ms,
    run_reference_sql,
    make_df,
    write_input_file,
    make_page_row,
    collect_sorted_rows,
)

# These response bodies are synthetic test data.
ERROR = '{"code":1,"message":"busy"}'
INVALID_JSON_BODIES = [
    " ",
    "<html>",
    "[",
    "[[1],[2]",
    '{"a":',
    "[] x",
    "[][]",
    "[],[]",
    "[]]",
    "{}}",
    "[['a']]",
    "[[1,]]",
]
INVALID_JSON_BODIES += [
    '[{"id":1,"time":1700000000000}]],"x":[1',
    '[]],"x":[[]',
    '[]]},"envelope":{"x":[[]',
    "[]]}}",
]
WRONG_SHAPE_BODIES = [ERROR, "null", "7", '"text"', "true", "[null]", "[1]", '[""]']

STATUS_CASES = {
    ("candle", "anchor"): {
        "[]": ("empty", 0),
        ' [[1,"x",null,{"a":[]}],[]] ': ("ok", 2),
        "[[1],null]": ("wrong_shape", None),
        "[[1],{}]": ("wrong_shape", None),
        '["[1]"]': ("wrong_shape", None),
        "{}": ("wrong_shape", None),
        "[[NaN]]": ("not_json", None),
    },
    ("trade", "anchor"): {
        "[ ]": ("empty", 0),
        '[{},{"id":[1],"isBuyerMaker":"yes"},{"id":1,"id":2}]': ("ok", 3),
        '[{"isBuyerMaker":{"a":1,"a":2}}]': ("ok", 1),
        "[{},[]]": ("wrong_shape", None),
        '{"id":1}': ("wrong_shape", None),
        '[{"price":{"a":}}]': ("not_json", None),
    },
    ("catalogue", "anchor"): {
        "{}": ("empty", 0),
        '{"A/B":{},"A/B":{"id":{"x":1}},"C/D":{}}': ("ok", 2),
        '{"A/B":{},"C/D":null}': ("wrong_shape", None),
        '{"A/B":[],"C/D":{}}': ("wrong_shape", None),
        "[]": ("wrong_shape", None),
    },
    ("catalogue", "target"): {
        '[{"instrument_id":null},{}]': ("ok", 2),
        "{}": ("wrong_shape", None),
    },
}


@pytest.mark.parametrize(("kind", "venue"), STATUS_CASES)
def test_page_statuses(kind, venue):
    expected = {
        **STATUS_CASES[kind, venue],
        **dict.fromkeys([None, ""], ("no_body", None)),
        **dict.fromkeys(INVALID_JSON_BODIES, ("not_json", None)),
        **dict.fromkeys(WRONG_SHAPE_BODIES, ("wrong_shape", None)),
    }
    pages_df = make_df(
        [*((venue, body) for body in expected), ("Anchor", "[[]]")],
        "venue string, body string",
    )
    checked_df = check_pages(pages_df.withColumn("sent", pages_df.body), kind)
    actual = {row.sent: (row.status, row.records) for row in checked_df.collect()}
    assert actual == {**expected, "[[]]": ("unknown_venue", None)}


def test_json_response_files_and_parquet_tables_give_same_result(spark, tiny, landing):
    for table, request_columns in {
        "catalogue_pages": ["snapshot_day"],
        "candle_pages": ["symbol", "page_no"],
    }.items():
        for row in pq.read_table(f"{tiny}/{table}.parquet").to_pylist():
            partition_dirs = (
                f"{name}={quote(str(row[name]), safe='')}"
                for name in ("venue", *request_columns)
            )
            json_file = Path(landing, table, *partition_dirs, f"{row['page_id']}.json")
            json_file.parent.mkdir(parents=True, exist_ok=True)
            json_file.write_text(row["body"] or "")
            os.utime(json_file, (0, 1_700_000_000 + row["page_id"]))
    assert_same_rows(
        plans.repaired_history_table(spark, landing),
        run_reference_sql("repaired_history_table", tiny),
    )


def test_duplicate_json_key_in_boolean_field_nulls_only_that_field(spark, landing):
    body = '[{"id":1,"time":0,"isBuyerMaker":{"a":1,"a":2},"isBestMatch":true},{"id":2,"time":0,"isBuyerMaker":false}]'
    write_input_file(
        landing, "trade_pages", [make_page_row(1, "anchor", "AB", 0, body)]
    )
    exported_df = plans.anchor_trades_export(spark, landing)
    assert collect_sorted_rows(
        exported_df, "trade_id", "is_buyer_maker", "is_best_match"
    ) == [(1, None, True), (2, False, None)]


def test_string_columns_are_coerced_only_when_all_values_are_numeric():
    schema = "pair string, `a.b` string, n int, price string, note string, blank string"
    rows = [
        ("x", " 1", 5, "1", "1", None),
        ("y", "-2 ", 6, "2.5", "", None),
        ("y", None, 7, None, "z", None),
    ]
    df = make_df(rows, schema)
    coerced_df = coerce_columns(df)
    assert [data_type for _, data_type in coerced_df.dtypes] == [
        "string",
        "bigint",
        "int",
        "double",
        "string",
        "string",
    ]
    assert coerced_df.columns == df.columns and collect_sorted_rows(coerced_df)[0] == (
        "x",
        1,
        5,
        1.0,
        "1",
        None,
    )
    assert collect_sorted_rows(
        profile_string_columns(df, "pair")
        .filter("column_name = 'note'")
        .drop("column_name")
    ) == [
        ("pair", "x", "bigint", 1, 0, 1.0, 1.0, None),
        ("pair", "y", "string", 2, 2, None, None, ""),
        ("table", "", "string", 3, 2, None, None, ""),
    ]
    for unchanged_df in (df.select("n"), df.limit(0)):
        assert coerce_columns(unchanged_df).dtypes == unchanged_df.dtypes


def test_declared_fields_use_latest_record_and_type_mismatches_are_counted(
    spark, landing, out
):
    older_trades = [{"id": 1, "time": 0, "fee": {"rate": 9, "asset": "old"}}]
    newer_trades = [
        {"id": 1, "time": 0, "fee": {"rate": "1e-8"}, "lane": "1e18", "final": True},
        {
            "id": 2,
            "time": 5,
            "fee": {"rate": "", "asset": ' a,"b" '},
            "lane": 1.5,
            "final": None,
            "other": 1,
        },
    ]
    pages = [
        make_page_row(1, "anchor", "AB", 1, newer_trades),
        make_page_row(2, "anchor", "AB", 0, older_trades),
        make_page_row(3, "anchor", "AB", 2, ERROR),
    ]
    write_input_file(landing, "trade_pages", pages)
    fields = {
        ANCHOR: {
            "fee.rate": "double",
            "fee.asset": "string",
            "lane": "bigint",
            "final": "boolean",
        }
    }
    assert collect_sorted_rows(
        plans.declared_trades_export(spark, landing, out, fields).drop(
            "venue", "key_name", "ts"
        )
    ) == [
        (1, 1e-8, None, 10**18, True, 0),
        (2, None, ' a,"b" ', None, None, 2),
    ]
    [csv_file] = Path(
        VersionedOutput(spark, f"{out}/declared_trades").current(), "anchor/key_name=AB"
    ).glob("*.csv")
    header, first_row, _ = csv_file.read_text().splitlines()
    assert (header, first_row) == (
        "id,time,fee.rate,fee.asset,lane,final,misfits",
        f"1,0,0.00000001,,{10**18},true,0",
    )
    assert collect_sorted_rows(
        get_quarantine_table(spark, out).read(), "page_id", "status"
    ) == [(3, "wrong_shape")]
