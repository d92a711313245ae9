"""Every query with an exact result matches its reference SQL.

Set TEST_DATASETS to a comma-separated list of directories in TEST_DATA_DIR to check other datasets.
"""

import os

import pyarrow as pa
import pytest

from twintape.cli import JOBS

from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "other", [[1.0, 0.0], [1.0, float("nan")], [1.000001, None], [1.0], [1, None]]
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": other}), pa.table({"x": [1.0, None]}))
