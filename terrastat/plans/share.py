"""Renewable share of generation per bidding area.

The share is ``100 * renewable energy / all energy`` of an area. It is given
per quarter hour (``15min``, periods as UTC ``yyyy-MM-dd HH:mm:ss``), per local
day (``day``, periods ``yyyy-MM-dd``), and as trailing means of the daily
shares over 7, 30 and 365 days of data (``week``, ``month``, ``year``, dated
at the window's last day; incomplete windows give no row). New rows are
appended to the stored series only for periods it does not hold yet, so
stored values are never revised.

Energy is summed per area and quarter hour first, so every later step works
on one row per area and period, however many units report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.dates import local_date, period_key
from terrastat.functions.numbers import EXACT, exact, round_half_even
from terrastat.operators.reconcile import insert_missing
from terrastat.operators.windows import rolling_means
from terrastat.plans.energy import TZ, latest_readings
from terrastat.sources.tables import read_table

# Production types counted as renewable generation (bidding-zone type names).
RENEWABLE_TYPES = [
    "Biomass", "Geothermal", "Hydro Run-of-river and poundage", "Hydro Water Reservoir",
    "Marine", "Other renewable", "Solar", "Wind Offshore", "Wind Onshore",
]
SHARE_KEY = ["_key", "country", "category"]
SHARE_COLUMNS = ["period", "country", "category", "value", "year"]
SHARE_SCHEMA = "period string, country string, category string, value double, year string"
# Decimals kept for a share in percent.
SCALE = 6


def _share(renewable: str, total: str):
    return F.when(F.col(total) > 0,
                  round_half_even(F.lit(100) * F.col(renewable) / F.col(total), SCALE))


def quarter_hour_totals(readings: DataFrame,
                        renewable_types: Sequence[str] = RENEWABLE_TYPES) -> DataFrame:
    """``(country, reading_ts, renewable, total)``: exact MW sums per area and quarter hour."""
    latest = latest_readings(readings)
    mw = exact(F.coalesce(F.col("mw"), F.lit(0.0)))
    return latest.groupBy(F.col("area").alias("country"), "reading_ts").agg(
        F.sum(F.when(F.col("production_type").isin(*renewable_types), mw)
              .otherwise(F.lit(0).cast(EXACT))).alias("renewable"),
        F.sum(mw).alias("total"))


def utc_text(instant: str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone."""
    return F.expr(f"cast(timestampadd(SECOND, unix_timestamp({instant}), TIMESTAMP_NTZ '1970-01-01 00:00:00') as string)")


def renewable_share_series(readings: DataFrame, tz: str = TZ,
                           renewable_types: Sequence[str] = RENEWABLE_TYPES) -> DataFrame:
    """Share rows at every grain, one per (period, country, category)."""
    qh = quarter_hour_totals(readings, renewable_types)
    fifteen = qh.select(
        utc_text("reading_ts").alias("period"), "country",
        F.lit("15min").alias("category"), _share("renewable", "total").alias("value"))
    daily = qh.groupBy("country", local_date("reading_ts", tz).alias("day")).agg(
        F.sum("renewable").alias("renewable"), F.sum("total").alias("total")) \
        .select("country", "day", _share("renewable", "total").alias("value"))
    days = daily.select(F.date_format("day", "yyyy-MM-dd").alias("period"), "country",
                        F.lit("day").alias("category"), "value")
    rolled = rolling_means(daily, ["country"], "day", "value", date_col="day").select(
        F.date_format("day", "yyyy-MM-dd").alias("period"), "country",
        F.col("grain").alias("category"), round_half_even("value", SCALE).alias("value"))
    rows = fifteen.unionByName(days).unionByName(rolled).where(F.col("value").isNotNull())
    return rows.withColumn("year", F.substring("period", 1, 4)).select(*SHARE_COLUMNS)


def renewable_share(readings: DataFrame, stored: DataFrame | None = None,
                    tz: str = TZ) -> DataFrame:
    """Next state of the stored share series: stored rows plus rows of unseen periods,
    whatever spelling the store gives its periods."""
    series = renewable_share_series(readings, tz)
    if stored is None:
        return series
    key = period_key("period", F.col("category") == "15min")
    return insert_missing(stored.select(*SHARE_COLUMNS, key.alias("_key")), series.withColumn("_key", key),
                          SHARE_KEY).drop("_key")


def run_renewable_share(spark, folder: str) -> DataFrame:
    """Renewable share series of every bidding area, from an empty stored series."""
    return renewable_share(read_table(spark, folder, "grid_readings"))
