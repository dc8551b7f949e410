"""Positions in a global order, computed without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Here the rows
are range-partitioned by the sort, numbered inside each partition, and shifted
by the row counts of the partitions before them (a table with one row per
partition). The work stays spread over the cluster. The partitioned rows are
written once, as sampling the range borders again could move them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.session import work_dir


def global_row_number(df: DataFrame, order: Sequence[Column | str], out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (ties broken arbitrarily).

    Give a total order (unique keys) for a deterministic numbering.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, "_part")
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_off"))
