"""Geometry as column arithmetic: map projection and point-in-polygon tests.

Both run inside the JVM on whole columns; no geometry library is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid (ETRS89) and UTM zone 32N, as used by EPSG:25832.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM32_CENTRAL_MERIDIAN = 9.0


def _series(n: float):
    """Krueger n-series coefficients (to fourth order) for the inverse transverse Mercator."""
    rect = GRS80_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = [
        n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
        n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
        17 * n ** 3 / 480 - 37 * n ** 4 / 840,
        4397 * n ** 4 / 161280,
    ]
    delta = [
        2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
        7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
        56 * n ** 3 / 15 - 136 * n ** 4 / 35,
        4279 * n ** 4 / 630,
    ]
    return rect, beta, delta


def utm_to_wgs84(easting, northing, central_meridian: float = UTM32_CENTRAL_MERIDIAN) -> Column:
    """Struct ``(lon, lat)`` in degrees from UTM metres (northern hemisphere).

    Uses the Krueger series (Karney 2011) to fourth order, accurate to well
    under a millimetre inside the zone. Each stage of the series runs in a
    lambda over the previous stage's struct, so every intermediate value is a
    variable rather than a copy of its expression: the expression stays small
    wherever the optimizer moves it (a filter on the result, for instance).
    Null input gives null output.
    """
    e = F.col(easting) if isinstance(easting, str) else easting
    nn = F.col(northing) if isinstance(northing, str) else northing
    f = 1 / GRS80_INV_F
    n = f / (2 - f)
    rect, beta, delta = _series(n)

    def unwind(p):
        xi, eta = p["xi"], p["eta"]
        xi_p, eta_p = xi, eta
        for j, b in enumerate(beta, start=1):
            xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
            eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
        return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))

    def conformal(p):
        return F.struct(F.asin(F.sin(p["xi"]) / F.cosh(p["eta"])).alias("chi"),
                        F.atan2(F.sinh(p["eta"]), F.cos(p["xi"])).alias("lam"))

    def geodetic(p):
        phi = p["chi"]
        for j, d in enumerate(delta, start=1):
            phi = phi + d * F.sin(2 * j * p["chi"])
        return F.struct((F.lit(central_meridian) + p["lam"] * (180.0 / math.pi)).alias("lon"),
                        (phi * (180.0 / math.pi)).alias("lat"))

    start = F.array(F.struct((nn / (UTM_SCALE * rect)).alias("xi"),
                             ((e - UTM_FALSE_EASTING) / (UTM_SCALE * rect)).alias("eta")))
    point = F.transform(F.transform(F.transform(start, unwind), conformal), geodetic)[0]
    return F.when(e.isNotNull() & nn.isNotNull(), point)


def _edges(ring: Column):
    """Index sequence over the edges of a closed ring (last point repeats the first)."""
    return F.sequence(F.lit(0), F.size(ring) - 2)


def _on_edge(ring: Column, px: Column, py: Column) -> Column:
    def test(i):
        a, b = ring[i], ring[i + 1]
        ax, ay, bx, by = a[0], a[1], b[0], b[1]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        scale = F.greatest(F.abs(bx - ax), F.abs(by - ay), F.lit(1e-300))
        return ((F.abs(cross) <= F.lit(1e-12) * scale)
                & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
                & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))
    return F.exists(_edges(ring), test)


def _inside(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test (boundary points are handled separately)."""
    def crossing(i):
        a, b = ring[i], ring[i + 1]
        ax, ay, bx, by = a[0], a[1], b[0], b[1]
        straddles = (ay > py) != (by > py)
        x_at = (bx - ax) * (py - ay) / (by - ay) + ax
        return F.when(straddles & (px < x_at), 1).otherwise(0)
    count = F.aggregate(F.transform(_edges(ring), crossing), F.lit(0), lambda acc, x: acc + x)
    return count % 2 == 1


def strictly_contains(rings, lon, lat) -> Column:
    """True if the point lies strictly inside the outer ring and not in or on a hole.

    ``rings`` is ``array<array<array<double>>>``: the outer ring, then holes,
    each a closed list of ``[lon, lat]`` points.
    """
    r = F.col(rings) if isinstance(rings, str) else rings
    px = F.col(lon) if isinstance(lon, str) else lon
    py = F.col(lat) if isinstance(lat, str) else lat
    outer = r[0]
    holes = F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0)))
    return (_inside(outer, px, py) & ~_on_edge(outer, px, py)
            & F.forall(holes, lambda h: ~_inside(h, px, py) & ~_on_edge(h, px, py)))


def grid_cell(lon, lat, cell: float) -> Column:
    """Grid cell key of a point for an equi-join against polygon cells."""
    x = F.col(lon) if isinstance(lon, str) else lon
    y = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"))


def ring_cells(rings, cell: float) -> Column:
    """All grid cells covering the bounding box of the outer ring."""
    r = F.col(rings) if isinstance(rings, str) else rings
    xs = F.transform(r[0], lambda p: p[0])
    ys = F.transform(r[0], lambda p: p[1])
    x0, x1 = F.floor(F.array_min(xs) / cell), F.floor(F.array_max(xs) / cell)
    y0, y1 = F.floor(F.array_min(ys) / cell), F.floor(F.array_max(ys) / cell)
    return F.flatten(F.transform(
        F.sequence(x0, x1),
        lambda cx: F.transform(F.sequence(y0, y1),
                               lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))
