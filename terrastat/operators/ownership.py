"""Tag units with the owner whose id set contains them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_owner(units: DataFrame, ownership: DataFrame, unit_id: str = "id",
              out: str = "region_owner") -> DataFrame:
    """Adds ``out``: the first owner (lowest ``owner_row``) listing the unit, else null.

    ``ownership`` is ``(owner_row, owner, unit_id)``, one row per listed unit.
    It is reduced to one owner per unit before the left join, so a unit listed
    by several owners is never duplicated; Spark broadcasts the reduced side
    only when its measured size is below the broadcast threshold.
    """
    first = ownership.groupBy(F.col("unit_id").alias("_uid")) \
        .agg(F.min_by("owner", "owner_row").alias(out))
    joined = units.join(first, units[unit_id] == first["_uid"], "left")
    return joined.drop("_uid")
