"""Reconciliation and window operators: documented edge cases and idempotence."""

import datetime as dt

from pyspark.sql import functions as F

from terrastat.operators import reconcile as rc
from terrastat.operators.windows import (keep_trailing_span, rolling_means, rolling_sum_complete,
                                         rolling_time_sum)
from tests.compare import assert_same

KV = "k string, j string, v double"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_diff_changes_null_keys_match(spark):
    target = spark.createDataFrame([("a", None, 1.0), ("b", "x", 2.0)], KV)
    source = spark.createDataFrame([("a", None, 1.0), ("b", "x", 3.0), ("c", None, 1.0)], KV)
    got = _rows(rc.diff_changes(target, source, ["k", "j"], ["v"]), "k", "action")
    assert got == [("a", "unchanged"), ("b", "update"), ("c", "insert")]


def test_upsert_changed_new_null_overwrites_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", None, 5.0), ("b", None, 1.0)], KV)
    source = spark.createDataFrame([("a", None, None), ("c", None, 2.0)], KV)
    once = rc.upsert_changed(target, source, ["k", "j"], ["v"])
    assert _rows(once, "k", "v") == [("a", None), ("b", 1.0), ("c", 2.0)]
    twice = rc.upsert_changed(once, source, ["k", "j"], ["v"])
    assert_same(twice, once.toPandas())


def test_upsert_rounded_compares_at_three_decimals(spark):
    schema = "k string, value double, `update` date, note string"
    target = spark.createDataFrame([("a", 1.234, dt.date(2024, 1, 1), "n"),
                                    ("b", 1.234, dt.date(2024, 1, 1), "n")], schema)
    source = spark.createDataFrame([("a", 1.2344), ("b", 1.2346)], "k string, value double")
    out = {r.k: r for r in rc.upsert_rounded(target, source, ["k"], "value", 3,
                                             "2025-01-01").collect()}
    assert (out["a"].value, out["a"].note, str(out["a"].update)) == (1.234, "n", "2024-01-01")
    assert (out["b"].value, out["b"].note, str(out["b"].update)) == (1.235, None, "2025-01-01")


def test_mirror_snapshot_version_rules(spark):
    schema = "id string, last_update timestamp, v int"
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    target = spark.createDataFrame([("same", t0, 1), ("older", t0, 1), ("gone", t0, 1)], schema)
    source = spark.createDataFrame([("same", t0.replace(microsecond=500), 2),
                                    ("older", t0 - dt.timedelta(days=1), 2),
                                    ("new", t0, 2)], schema)
    out = {r.id: r.v for r in rc.mirror_snapshot(target, source, "id", "last_update").collect()}
    assert out == {"same": 1, "older": 2, "new": 2}
    acts = dict(_rows(rc.mirror_changes(target, source, "id", "last_update"), "id", "action"))
    assert acts == {"same": "unchanged", "older": "update", "new": "insert", "gone": "delete"}
    assert rc.mirror_snapshot(target, source.limit(0), "id", "last_update").isEmpty()


def test_insert_missing_and_replace_matching(spark):
    target = spark.createDataFrame([("a", None, 1.0), ("b", None, 1.0)], KV)
    source = spark.createDataFrame([("a", None, 9.0), ("c", None, 3.0)], KV)
    assert _rows(rc.insert_missing(target, source, ["k", "j"]), "k", "v") == [
        ("a", 1.0), ("b", 1.0), ("c", 3.0)]
    dup = source.unionByName(spark.createDataFrame([("a", None, 8.0)], KV))
    assert _rows(rc.replace_matching(target, dup, ["k", "j"]), "k", "v") == [
        ("a", 8.0), ("a", 9.0), ("b", 1.0), ("c", 3.0)]
    assert _rows(rc.stale_keys(target, source, ["k", "j"]), "k") == [("b",)]


def test_rolling_means_complete_windows_only(spark):
    df = spark.createDataFrame([("s", i, float(i)) for i in range(1, 9)] + [("t", 1, 1.0)],
                               "key string, day int, value double")
    out = rolling_means(df, ["key"], "day", "value", {"week": 7}, date_col="day")
    assert _rows(out, "key", "day", "value") == [("s", 7, 4.0), ("s", 8, 5.0)]


def test_rolling_sum_null_until_twelve(spark):
    df = spark.createDataFrame([("pv", m, 1.0) for m in range(1, 14)],
                               "type string, month int, value double")
    out = [r.trailing for r in rolling_sum_complete(df, ["type"], "month", "value").orderBy(
        "month").collect()]
    assert out == [None] * 11 + [12.0, 12.0]


def test_time_window_counts_calendar_days(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in (0, 1, 364, 365, 366)]
    df = spark.createDataFrame([("a", d, float(2 ** i)) for i, d in enumerate(days)],
                               "area string, day date, e double")
    out = dict(_rows(rolling_time_sum(df, ["area"], "day", "e", 365), "day", "trailing"))
    assert [out[d] for d in days] == [1.0, 3.0, 7.0, 14.0, 28.0]
    kept = keep_trailing_span(df, ["area"], "day", 365)
    assert sorted(r.day for r in kept.collect()) == days[1:]


def test_dedup_order_is_independent_of_partitioning(spark):
    from terrastat.operators.dedup import asc, dedup_ordered
    rows = [("k%d" % (i % 50), i % 7, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, o int, v double")
    a = dedup_ordered(df.repartition(1), ["k"], asc("o"), keep="first", tie_break=True)
    b = dedup_ordered(df.repartition(13, "v"), ["k"], asc("o"), keep="first", tie_break=True)
    assert_same(a, b.toPandas())
    assert a.where(F.col("o") != 0).count() == 0
