"""Test helpers for building inputs, running reference SQL over a data directory, and comparing results."""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twintape.plain_sql import build_standalone_sql
from twintape.session import setting
from twintape.settings import PAIRED_OHLCV_COLUMNS
from twintape.sources.tables import SCHEMAS

BARS_SCHEMA = "key_name string, ts timestamp_ntz, open double, high double, low double, close double, volume double"
ALIGNED_SCHEMA = "key_name string, day date, " + ", ".join(
    f"{name} double" for name in PAIRED_OHLCV_COLUMNS
)
TRADES_SCHEMA = "venue string, key_name string, trade_id bigint, ts timestamp_ntz, price double, qty double, side string"


class SimulatedFailure(Exception):
    """Raised to simulate a job failing before it completes."""


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2023-01-01."""
    return date(2022, 12, 31) + timedelta(days=day_number)


def make_timestamp(
    day_number: int, hours: float = 0, **timedelta_kwargs: float
) -> datetime:
    """Return a timestamp offset from midnight on the given day, where day 1 is 2023-01-01."""
    return datetime(2022, 12, 31) + timedelta(
        days=day_number, hours=hours, **timedelta_kwargs
    )


def epoch_ms(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def iso(time: datetime) -> str:
    return time.isoformat(timespec="milliseconds") + "Z"


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def write_input_file(
    data_dir: str, table: str, rows: Iterable[tuple] | pa.Table
) -> Path:
    """Atomically add a Parquet file to an input table and return its path."""
    path = Path(data_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, SCHEMAS[table]),
        temp_path,
    )
    return temp_path.rename(path)


def make_page_row(
    page_id: int, venue: str, symbol: str, page_no: int, body: object
) -> tuple:
    """Build a candle_pages or trade_pages row. A list body is serialized as JSON; any other body is used as is."""
    return (
        page_id,
        venue,
        symbol,
        page_no,
        make_timestamp(1),
        json.dumps(body) if isinstance(body, list) else body,
    )


def make_catalogue_row(
    page_id: int, venue: str, snapshot_day: int, symbols: Iterable[str]
) -> tuple:
    """Build a catalogue_pages row."""
    body = (
        {symbol: {} for symbol in symbols}
        if venue == "anchor"
        else [{"instrument_id": symbol} for symbol in symbols]
    )
    return page_id, venue, day(snapshot_day), json.dumps(body)


def make_constant_history(
    key_name: str, days: int = 400, **overrides: dict[int, float | None]
) -> list[tuple]:
    """Build aligned rows with OHLC 100, 110, 90, 105 on both venues, applying `overrides` by column and day number."""
    defaults = dict(
        zip(PAIRED_OHLCV_COLUMNS, (100.0, 110.0, 90.0, 105.0, 1.0) * 2, strict=True)
    )
    return [
        (
            key_name,
            day(day_number),
            *(
                overrides.get(column, {}).get(day_number, value)
                for column, value in defaults.items()
            ),
        )
        for day_number in range(1, days + 1)
    ]


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB over the tables in `data_dir`. Missing tables are treated as empty."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                conn.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(table)
            else:
                conn.register(table, make_arrow_table([], SCHEMAS[table]))
        return conn.sql(build_standalone_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance for summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        matches = matches | (
            actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
        )
        mismatches = np.flatnonzero(~matches)[:2]
        assert not len(
            mismatches
        ), f"{actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def executed_scans(spark: SparkSession) -> Iterator[list[list[str]]]:
    """Yield a list that is populated on exit with the paths of each file scan executed in the `with` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    id_before = get_latest_execution_id()
    untruncated_metadata = setting(spark, "spark.sql.maxMetadataStringLength", 10**6)
    with untruncated_metadata, setting(spark, "spark.sql.ui.explainMode", "simple"):
        yield scans
        id_after = get_latest_execution_id()
    for execution in map(status_store.execution, range(id_before + 1, id_after + 1)):
        plan = (
            execution.get().physicalPlanDescription().partition("Initial Plan")[0]
            if execution.isDefined()
            else ""
        )
        scans += [
            paths.split(", ")
            for paths in re.findall(r"Location: \w+\(\d+ paths\)\[(.*?)\]", plan)
        ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action` with automatic broadcast joins disabled."""
    spark_context = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        action()
    return get_total_shuffle_bytes() - bytes_before
