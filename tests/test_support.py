"""Verify that ``assert_same_table``, which most tests rely on, detects differences."""

from math import nan

import pyarrow as pa
import pytest

from tests.support import assert_same_table

TABLE = {
    "key": ["a", "a", None],
    "value": [1.0, nan, None],
    "years": [[1, 2], [], None],
}


def test_ignores_row_order_and_floating_point_noise():
    noisy = pa.table(TABLE | {"value": [1.0 + 1e-13, nan, None]}).take([2, 0, 1])
    assert_same_table(noisy, pa.table(TABLE))


@pytest.mark.parametrize(
    "other",
    [
        pa.table(TABLE | {"value": [1.00001, nan, None]}),
        pa.table(TABLE | {"value": [1.0, None, None]}),
        pa.table(TABLE | {"key": ["a", "a", ""]}),
        pa.table(TABLE | {"years": [[2, 1], [], None]}),
        pa.table(TABLE | {"years": [[1.0, 2.0], [], None]}),
        pa.table(TABLE).rename_columns(["key", "price", "years"]),
        pa.table(TABLE).take([0, 1, 1, 2]),
        pa.table(TABLE).take([0, 2]),
    ],
)
def test_detects_value_schema_and_row_count_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(other, pa.table(TABLE))
