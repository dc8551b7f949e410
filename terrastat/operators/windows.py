"""Window operators over keyed time series.

Every window is partitioned by the series key, so each task holds one series.
Series are aggregated to days or months before they reach a window, which
keeps a partition small even when one key dominates the raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLLING_GRAINS = {"week": 7, "month": 30, "year": 365}


def rolling_means(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  horizons: Mapping[str, int] = ROLLING_GRAINS, date_col: str = "date") -> DataFrame:
    """Trailing means over the last *n* rows, one row per complete window.

    Windows count rows, not time, so a gap simply stretches the window. A
    window is emitted only when it holds *n* rows and no null value. Output
    columns: ``keys``, ``grain``, ``date_col`` (the last row's ``order``),
    ``value``.
    """
    base = Window.partitionBy(*keys).orderBy(order)
    means = []
    for grain, n in horizons.items():
        frame = base.rowsBetween(1 - n, 0)
        means.append(F.when(F.count(F.col(value)).over(frame) == n,
                            F.avg(F.col(value)).over(frame)).alias(f"_m_{grain}"))
    wide = df.select(*keys, F.col(order).alias(date_col), *means)
    pairs = F.array(*[F.struct(F.lit(g).alias("grain"), F.col(f"_m_{g}").alias("value"))
                      for g in horizons])
    long = wide.select(*keys, date_col, F.explode(pairs).alias("_g"))
    return (long.select(*keys, "_g.grain", date_col, "_g.value")
            .where(F.col("value").isNotNull()))


def rolling_sum_complete(df: DataFrame, keys: Sequence[str], order: str, value: str,
                         n: int = 12, out: str = "trailing") -> DataFrame:
    """Sum over this row and the ``n - 1`` preceding rows; null until ``n`` rows exist."""
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.when(F.count(F.lit(1)).over(frame) == n,
                                     F.sum(F.col(value)).over(frame)))


def rolling_time_sum(df: DataFrame, keys: Sequence[str], date: str, value: str,
                     days: int = 365, out: str = "trailing") -> DataFrame:
    """Sum over the calendar range ``(date - days, date]``; partial windows are kept."""
    frame = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))
             .rangeBetween(1 - days, 0))
    return df.withColumn(out, F.sum(F.col(value)).over(frame))


def keep_trailing_span(df: DataFrame, keys: Sequence[str], date: str, days: int = 365) -> DataFrame:
    """Keep rows on or after the series' last date minus ``days`` (inclusive)."""
    last = F.max(F.col(date)).over(Window.partitionBy(*keys))
    return (df.withColumn("_series_last", last)
            .where(F.col(date) >= F.date_sub(F.col("_series_last"), days))
            .drop("_series_last"))


def running_total(df: DataFrame, keys: Sequence[str], order: str,
                  values: Sequence[str]) -> DataFrame:
    """Cumulative sums of ``values`` per key in ``order``."""
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        df = df.withColumn(v, F.sum(F.col(v)).over(frame))
    return df
