"""Parallel arrays, as time series interfaces deliver them, become rows."""

import pytest

from terrastat.operators.reshape import explode_aligned


@pytest.mark.parametrize("mode, expected", [
    ("pad", [("a", 0, "t0", 1.0, 5.0), ("a", 1, "t1", None, None), ("a", 2, "t2", 3.0, None),
             ("b", 0, "t0", None, 7.0)]),
    ("shortest", [("a", 0, "t0", 1.0, 5.0)]),
])
def test_arrays_of_different_lengths(spark, mode, expected):
    series = spark.createDataFrame(
        [("a", ["t0", "t1", "t2"], [1.0, None, 3.0, 4.0], [5.0]), ("b", ["t0"], None, [7.0]), ("c", [], [1.0], [1.0]),
         ("d", None, [1.0], [1.0])], "id string, time array<string>, low array<double>, high array<double>")
    rows = explode_aligned(series, "time", ["low", "high"], keep=["id"], mode=mode).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == expected
