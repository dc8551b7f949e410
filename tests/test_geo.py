"""Projection and point-in-polygon tests against independent formulations."""

import math

import numpy as np
from terrastat.functions.geo import GRS80_A, GRS80_INV_F, utm_to_wgs84


def _forward_utm32(lon_deg, lat_deg):
    """Forward transverse Mercator (Krueger series, sixth order) in numpy."""
    f = 1 / GRS80_INV_F
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    rect = GRS80_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
    alpha = [
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        49561 * n ** 4 / 161280,
    ]
    phi = np.radians(lat_deg)
    lam = np.radians(lon_deg - 9.0)
    t = np.sinh(np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi)))
    xi = np.arctan2(t, np.cos(lam))
    eta = np.arctanh(np.sin(lam) / np.sqrt(1 + t ** 2))
    x, y = eta.copy(), xi.copy()
    for j, a in enumerate(alpha, start=1):
        y = y + a * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
        x = x + a * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
    return 500000.0 + 0.9996 * rect * x, 0.9996 * rect * y


def test_inverse_projection_round_trips(spark):
    rng = np.random.default_rng(7)
    lons = rng.uniform(5.5, 15.5, 200)
    lats = rng.uniform(47.0, 55.5, 200)
    xs, ys = _forward_utm32(lons, lats)
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(xs, ys, lons, lats)]
    df = spark.createDataFrame(rows, "x double, y double, lon double, lat double")
    got = df.select("lon", "lat", utm_to_wgs84("x", "y").alias("p")).collect()
    for r in got:
        assert abs(r.p.lon - r.lon) < 1e-8
        assert abs(r.p.lat - r.lat) < 1e-8


def test_projection_anchor_and_nulls(spark):
    df = spark.createDataFrame([(500000.0, 0.0), (None, 5.0e6), (500000.0, None)],
                               "x double, y double")
    got = df.select(utm_to_wgs84("x", "y").alias("p")).collect()
    assert abs(got[0].p.lon - 9.0) < 1e-12 and abs(got[0].p.lat) < 1e-12
    assert got[1].p is None and got[2].p is None


def test_tag_owner_first_listing_wins(spark):
    from terrastat.operators.ownership import tag_owner
    units = spark.createDataFrame([("SEE91",), ("SEE92",), ("SEE93",)], "id string")
    owners = spark.createDataFrame([(2, "b", "SEE91"), (1, "a", "SEE91"), (3, "b", "SEE92")],
                                   "owner_row int, owner string, unit_id string")
    got = {r.id: r.region_owner for r in tag_owner(units, owners).collect()}
    assert got == {"SEE91": "a", "SEE92": "b", "SEE93": None}
