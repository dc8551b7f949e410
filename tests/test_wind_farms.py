"""Wind farms against a search over all pairs, on delivered turbines and on made-up dense sites."""

import random

import pytest

from terrastat.operators.components import connected_components
from terrastat.plans import wind
from terrastat.session import scratch_path


def number(text):
    try:
        return float((text or "").strip().replace(",", ".", 1))
    except ValueError:
        return None


def farms_by_pairs(rows, distance=1000):
    """``(farm, turbines, power)`` of rows ``(number, x, y, power)``, all texts."""
    rows = [(n, number(x), number(y), max(number(p) or 0, 0)) for n, x, y, p in rows]
    left = [r for r in rows if r[1] is not None and r[2] is not None and r[2] <= 1e7]
    found = []
    while left:
        farm, reached = [], [left.pop()]
        while reached:
            at = reached.pop()
            farm.append(at)
            near = [r for r in left if round((r[1] - at[1]) ** 2 + (r[2] - at[2]) ** 2, 3) <= distance ** 2]
            left = [r for r in left if r not in near]
            reached += near
        found.append((min(r[0] for r in farm), len(farm), round(sum(r[3] for r in farm), 3)))
    return sorted(found)


def farms(spark, turbines):
    return sorted((r.farm, r.turbines, round(r.net_power_kw, 3))
                  for r in wind.wind_farms(turbines, scratch_path(spark, "farms")).collect())


COLUMNS = ["einheit_mastr_nummer", "x_25832", "y_25832", "nettonennleistung"]


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_delivered_turbines(spark, request, which):
    turbines = spark.read.parquet(f"{request.getfixturevalue(which)}/wind_turbines.parquet")
    assert farms(spark, turbines) == farms_by_pairs([tuple(r) for r in turbines.select(*COLUMNS).collect()])


def test_dense_sites_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(f"SEE{n:04}", f"{rng.uniform(-9000, 9000):.2f}", f"{rng.uniform(5e6, 5.018e6):.1f}", "10,5") for n in range(330)]
    rows += [("a", "600000", "100", "-3"), ("b", "600600", "900", "n.a."), ("c", "601200,0", "1700.01", None),  # 1000 m, then a little more
             ("d", None, "1", "1"), ("e", "1", "10000001", "1"), ("f", "1.000,5", "1", "1"), ("g", "9" * 40, "1", "7"),
             ("h", "700000", "1", "1"), ("i", "700000", "1", "1")]
    turbines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    got = farms(spark, turbines)
    assert got == farms_by_pairs(rows)
    assert {("a", 2, 0.0), ("c", 1, 0.0), ("g", 1, 7.0), ("h", 2, 2.0)} <= set(got)
    assert farms(spark, turbines.limit(0)) == []


def test_components_of_long_chains(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    chain = [(a, b) for a, b in zip(order, order[1:]) if a != 7 and b != 7] + [(7, 7), (900, 901), (901, 900), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "u long, v long")).collect()}
    cut = order.index(7)
    expected = {n: min(part) for part in (order[:cut], order[cut + 1:], [900, 901]) if len(part) > 1 for n in part}
    assert found == expected


def test_size_estimates_stay_small(spark):
    order = list(range(100))
    random.Random(2).shuffle(order)
    cells = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long") \
        .selectExpr("struct(double(a) as a) as u", "struct(double(b) as a) as v")
    found = connected_components(cells)
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 100
    assert found.where("component.a = 0").count() == 100
