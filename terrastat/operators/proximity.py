"""Groups of points on a plane that stand close together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.operators.components import connected_components


def _within(distance: float) -> Column:
    """Whether points ``a`` and ``b`` are at most ``distance`` apart, exact to a thousandth of a unit."""
    dx, dy = F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")
    near = (F.abs(dx) <= distance + 1) & (F.abs(dy) <= distance + 1)
    dx, dy = dx.cast("decimal(15,3)"), dy.cast("decimal(15,3)")
    return F.when(near, dx * dx + dy * dy <= F.lit(distance * distance).cast("decimal(30,6)")).otherwise(False)


def group_nearby(points: DataFrame, distance: float, x: str = "x", y: str = "y") -> DataFrame:
    """``points`` with ``group``: points share it if a chain of points links them in which each is at most
    ``distance`` from the next. Points without a coordinate are left out.

    Points of one grid cell are always that close, so cells are linked instead of points. Of two cells side
    by side only the outermost point of every row (or column) can decide, so a crowded cell compares few.
    """
    edge = math.floor(distance / math.sqrt(2) * 1000) / 1000
    reach = math.ceil(distance / edge)
    cell = F.struct(F.rint(F.col(x) / edge).alias("cx"), F.rint(F.col(y) / edge).alias("cy"))
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("_cell", cell)
    spots = placed.select(F.col("_cell").alias("cell"), F.col(x).alias("x"), F.col(y).alias("y"))

    def outermost(along: str, pick) -> DataFrame:
        """Per cell and line, the point that lies furthest out along the axis ``along``."""
        line = "y" if along == "x" else "x"
        return spots.groupBy("cell", line).agg(pick(along).alias(along)).select("cell", F.struct("x", "y").alias("p"))

    def linked(along: str, steps: list[tuple[int, int]]) -> DataFrame:
        beyond = F.explode(F.array(*[F.struct((F.col("cell.cx") + i).alias("cx"), (F.col("cell.cy") + j).alias("cy"))
                                     for i, j in steps]))
        low = outermost(along, F.max).select(F.col("cell").alias("u"), F.col("p").alias("a"), beyond.alias("v"))
        high = outermost(along, F.min).select(F.col("cell").alias("v"), F.col("p").alias("b"))
        return low.join(high, "v").where(_within(distance)).select("u", "v").distinct()

    sideways = [(i, j) for i in range(1, reach + 1) for j in range(-reach, reach + 1)]
    links = linked("x", sideways).union(linked("y", [(0, j) for j in range(1, reach + 1)]))
    groups = connected_components(links).select(F.col("node").alias("_cell"), F.col("component").alias("_group"))
    return placed.join(groups.hint("merge"), "_cell", "left").select(
        *points.columns, F.coalesce("_group", "_cell").alias("group"))
