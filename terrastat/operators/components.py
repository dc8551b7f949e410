"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, of every node in ``links``.

    ``links`` has columns ``u`` and ``v`` of one orderable type; null ends and links to oneself are left out.
    Each step hangs the larger neighbours of a node on its smallest one, then the smaller neighbours too,
    which keeps components whole while long chains shrink to stars in few steps. The number of links never
    grows, and no task gathers a component.

    Steps pass their links on as files: Spark may multiply its size estimates at each join and keeps them
    over checkpoints, so after a dozen steps the estimate alone would fill the driver. The files are small enough
    to look fit for a broadcast, which the merge hints rule out.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> DataFrame:
        path = scratch_path(spark, "links")
        edges.write.parquet(path)
        return spark.read.schema(edges.schema).parquet(path)

    edges = stored(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("low"))
        edges = stored(larger.join(smallest.hint("merge"), "u")
                       .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
                               .alias("e")).select("e.*").where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
