"""The German regional key hierarchy: state (2 digits), district (5), municipality (8).

Matching a unit's municipality key to every region above it is a prefix
match. It is written as an equi-join on ``(level, key)`` after fanning each
fact out to its three levels, so Spark plans a hash join instead of a nested
loop over ``startswith``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.numbers import strip_text

LEVELS = (2, 5, 8)


def build_region_keys(regions: DataFrame, country: str = "DE") -> DataFrame:
    """``(region, level, key)`` per region of ``country`` with a non-blank key.

    States match on ``code[:2]``, districts on ``code[:5]``, every other or
    missing layer on ``code_short`` as a whole municipality key.
    """
    layer = F.col("layer")
    level = (F.when(layer == "state", F.lit(2))
             .when(layer == "district", F.lit(5))
             .otherwise(F.lit(8)))
    key = (F.when(layer == "state", F.substring("code", 1, 2))
           .when(layer == "district", F.substring("code", 1, 5))
           .otherwise(F.col("code_short")))
    out = (regions.where(F.col("country") == country)
           .select(F.col("id").alias("region"), level.alias("level"), key.alias("key")))
    return out.where(F.col("key").isNotNull() & (strip_text("key") != ""))


def fan_out_levels(facts: DataFrame, key: str = "ags_code") -> DataFrame:
    """Repeat each fact once per level with the key's prefix of that length."""
    levels = F.array(*[F.struct(F.lit(n).alias("level"), F.substring(key, 1, n).alias("key"))
                       for n in LEVELS])
    cols = [c for c in facts.columns if c != key]
    return (facts.select(*cols, F.explode(levels).alias("_lv"))
            .select(*cols, "_lv.level", "_lv.key"))


def join_code_hierarchy(facts: DataFrame, region_keys: DataFrame, key: str = "ags_code") -> DataFrame:
    """Match every fact to each region whose key it falls under (several may share a key)."""
    return fan_out_levels(facts, key).join(region_keys, ["level", "key"])
