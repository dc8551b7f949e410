"""Point-in-polygon join without a nested loop.

Each polygon is exploded into the grid cells its bounding box covers, each
point gets the one cell it falls in, and the two meet in an equi-join on the
cell. Only the few candidate pairs per cell run the exact containment test.
The polygon side is small per cell, so a crowded cell is still one hash
probe per point (and adaptive execution splits an oversized cell).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.geo import grid_cell, ring_cells, strictly_contains

# Cell edge in degrees: about 1 km, a few cells per city district.
DEFAULT_CELL = 0.01


def valid_polygons(polygons: DataFrame, rings: str = "rings") -> DataFrame:
    """Polygons whose outer ring has at least four points (a closed triangle)."""
    return polygons.where(F.size(F.col(rings)[0]) >= 4)


def join_point_in_polygon(points: DataFrame, polygons: DataFrame, polygon_id: str,
                          lon: str = "lon", lat: str = "lat", rings: str = "rings",
                          cell: float = DEFAULT_CELL, out: str | None = None) -> DataFrame:
    """Every point with the smallest ``polygon_id`` (as text) of the polygons strictly containing it.

    A point on a boundary, inside a hole, with a null coordinate or in no
    polygon gets null. All point columns are kept; one row per input row.
    """
    out = out or polygon_id
    polys = (valid_polygons(polygons, rings)
             .select(F.col(polygon_id).cast("string").alias("_pid"), F.col(rings).alias("_rings"),
                     F.explode(ring_cells(rings, cell)).alias("_cell")))
    keep = points.columns
    pts = points.withColumn("_row", F.monotonically_increasing_id()) \
        .withColumn("_cell", grid_cell(lon, lat, cell))
    cells = polys.withColumnRenamed("_cell", "_pcell")
    joined = pts.join(cells, (pts["_cell"] == cells["_pcell"])
                      & strictly_contains("_rings", F.col(lon), F.col(lat)), "left")
    per_point = joined.groupBy("_row").agg(F.first(F.struct(*keep)).alias("_p"),
                                          F.min("_pid").alias(out))
    return per_point.select("_p.*", out)
