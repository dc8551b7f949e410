"""Point-in-polygon against exact rational arithmetic."""

import os
from fractions import Fraction

import pandas as pd

from terrastat.plans import transit


def _inside_ring(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y):
            x_at = (bx - ax) * (y - ay) / (by - ay) + ax
            if x < x_at:
                inside = not inside
    return inside


def _on_ring(ring, x, y):
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
    return False


def _contains(rings, x, y):
    rings = [[(Fraction(px), Fraction(py)) for px, py in r] for r in rings]
    outer, holes = rings[0], rings[1:]
    if not _inside_ring(outer, x, y) or _on_ring(outer, x, y):
        return False
    return not any(_inside_ring(h, x, y) or _on_ring(h, x, y) for h in holes)


def _brute_force(spark, folder):
    stops = transit.stop_lookup(spark.read.parquet(os.path.join(folder, "transit_stops.parquet")))
    districts = pd.read_parquet(os.path.join(folder, "city_districts.parquet"))
    polys = [(str(r.number), [list(map(tuple, ring)) for ring in r.rings])
             for r in districts.itertuples() if len(r.rings[0]) >= 4]
    out = {}
    for s in stops.collect():
        x, y = Fraction(s.lon), Fraction(s.lat)
        hits = [n for n, rings in polys if _contains(rings, x, y)]
        out[s.stop_key] = min(hits) if hits else None
    return out


def test_districts_match_exact_arithmetic(spark, folder):
    expected = _brute_force(spark, folder)
    got = {r.stop_key: r.district for r in transit.run_stop_districts(spark, folder).collect()}
    assert got == expected


def test_hole_and_boundary(spark):
    square = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
              [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]
    broken = [[[0.0, 0.0], [4.0, 4.0]]]
    districts = spark.createDataFrame([("7", square), ("99", broken)],
                                      "number string, rings array<array<array<double>>>")
    stops = spark.createDataFrame(
        [(1, "inside", "3.0", "3.0"), (2, "in hole", "1.5", "1.5"), (3, "on edge", "4.0", "2.0"),
         (4, "hole edge", "2.0", "1.5"), (5, "outside", "5.0", "5.0"), (6, "no coords", "n/a", "1.0")],
        "stop_row long, name string, wgs84_lon string, wgs84_lat string")
    got = {r.stop_key: r.district for r in transit.stop_districts(stops, districts).collect()}
    assert got == {"inside": "7", "in hole": None, "on edge": None, "hole edge": None,
                   "outside": None}
