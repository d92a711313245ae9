"""Column expressions evaluated on synthetic edge-case values."""

from datetime import datetime

import numpy as np
import pytest

from twintape.functions import numbers, symbols, times
from twintape.settings import ANCHOR, TARGET

from tests.support import make_timestamp, day, make_df

INFINITY = float("inf")


def evaluate(column_fn, inputs, data_type):
    return [
        value
        for (value,) in make_df([(x,) for x in inputs], f"x {data_type}")
        .select(column_fn("x"))
        .collect()
    ]


def assert_cases(column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(column_fn, cases, data_type), strict=True)) == cases


def test_finite():
    assert_cases(
        numbers.finite,
        "double",
        {1.5: 1.5, 0.0: 0.0, 1.7e308: 1.7e308, 5e-324: 5e-324, None: None},
    )
    assert (
        evaluate(numbers.finite, [INFINITY, -INFINITY, float("nan")], "double")
        == [None] * 3
    )


def test_parse_number():
    valid = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "5.": 5.0, "1.2E-3": 0.0012}
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,000",
        "1\n",
        "\t1",
        "1 2",
        "١",
    ]
    assert_cases(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_whole_number():
    valid = {
        "7": 7,
        " -7 ": -7,
        "7.0": 7,
        "1.7E12": 1_700_000_000_000,
        "9223372036854775807": 2**63 - 1,
    }
    invalid = [None, "", "7.5", "true", "9223372036854775808", "1e30"]
    assert_cases(numbers.parse_whole_number, "string", valid | dict.fromkeys(invalid))


def test_round_amount_matches_numpy_on_ties():
    ties = (np.arange(2000) + 0.5) / 1e8
    assert evaluate(numbers.round_amount, ties, "double") == list(ties.round(8))


def test_format_amount():
    assert_cases(
        numbers.format_amount,
        "double",
        {1e-8: "0.00000001", 12345678.5: "12345678.50000000", None: None},
    )


def test_relative_deviation_is_symmetric_and_null_when_sum_is_zero_or_null():
    prices_df = make_df(
        [(90.0, 110.0), (110.0, 90.0), (0.0, 0.0), (1.0, -1.0), (None, 1.0)],
        "a double, b double",
    )
    actual = [
        value
        for (value,) in prices_df.select(numbers.relative_deviation("a", "b")).collect()
    ]
    assert actual == [0.2, 0.2, None, None, None]


def test_parse_iso_time():
    valid = {
        "2023-01-31T16:00:00.250Z": datetime(2023, 1, 31, 16, 0, 0, 250_000),
        "2023-09-03T00:30:00.000Z": datetime(2023, 9, 3, 0, 30),
        "1970-01-01T00:00:00.000Z": datetime(1970, 1, 1),
    }
    invalid = [
        None,
        "",
        "2023-02-30T16:00:00.000Z",
        "2023-01-31T24:00:00.000Z",
        "0000-00-00T00:00:00.000Z",
        "1969-12-31T16:00:00.000Z",
        "2023-01-31T16:00:00Z",
        "2023-01-31 16:00:00.000Z",
        "2023-01-31T16:00:00.000Z\n",
        "2023-01-31T16:00:00.000+01:00",
    ]
    assert_cases(times.parse_iso_time, "string", valid | dict.fromkeys(invalid))


def test_epoch_ms_round_trips_within_valid_year_range():
    session_tz_dst_gap_ms = 1_693_701_000_000
    valid = [0, 1, session_tz_dst_gap_ms, 253_402_300_799_999]
    invalid = [None, -1, 253_402_300_800_000, 2**63 - 1]
    cases = {value: value for value in valid} | dict.fromkeys(invalid)
    assert_cases(lambda x: times.epoch_ms(times.from_epoch_ms(x)), "bigint", cases)


def test_session_day_is_session_start_date():
    cases = {
        make_timestamp(2, 12): day(1),
        make_timestamp(2, 16, milliseconds=-1): day(1),
        make_timestamp(2, 16): day(2),
    }
    assert_cases(lambda x: times.session_day(x, 16), "timestamp_ntz", cases)


def test_only_timestamps_in_session_hour_are_normalised():
    cases = {
        make_timestamp(2, 16): make_timestamp(2),
        make_timestamp(2, 16.5): make_timestamp(2, 0.5),
        make_timestamp(2): make_timestamp(2),
        make_timestamp(2, 8): make_timestamp(2, 8),
    }
    assert_cases(
        lambda x: times.normalise_session_timestamp(x, 16), "timestamp_ntz", cases
    )


def test_floor_time():
    cases = {
        make_timestamp(2, 4): make_timestamp(2, 4),
        make_timestamp(2, 8, milliseconds=-1): make_timestamp(2, 4),
        make_timestamp(246, 0.5): make_timestamp(246),
    }
    assert_cases(lambda x: times.floor_time(x, 240), "timestamp_ntz", cases)


@pytest.mark.parametrize(
    ("venue", "cases"),
    [
        (ANCHOR, {"AB/CD": "ABCD", "a/b/c ": "abc ", "A-B/C": "A-BC"}),
        (TARGET, {"A-B-C": "ABC", "A/B": "A/B"}),
    ],
)
def test_key_name_removes_only_venue_specific_separator(venue, cases):
    assert_cases(lambda x: symbols.key_name(x, venue), "string", cases)
