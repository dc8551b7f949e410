"""Reports across the three plant registries (solar, storage, wind)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.codes import clean_id
from terrastat.functions.dates import month_start, parse_iso_date, parse_iso_or_dmy_date
from terrastat.functions.numbers import clean_double, exact, parse_decimal, round_half_even
from terrastat.sources.tables import read_table

REGISTRIES = ("solar", "storage", "wind")
_TABLE = {"solar": "solar_units", "storage": "storage_units", "wind": "wind_turbines"}


def duplicate_units(delivery: DataFrame, registry: str) -> DataFrame:
    """Unit numbers (trimmed, non-empty) found in two or more rows of one delivery.

    ``distinct_versions`` counts distinct whole rows, null equal to null. The
    rows are first collapsed to distinct versions with a count, so a unit
    number repeated many times reaches the second aggregation as a few rows.
    """
    uid = clean_id("einheit_mastr_nummer")
    version = F.struct(*[F.col(c) for c in delivery.columns])
    per_version = (delivery.where(uid.isNotNull())
                   .groupBy(uid.alias("unit_id"), version.alias("_v"))
                   .agg(F.count(F.lit(1)).alias("_n")))
    per_unit = per_version.groupBy("unit_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_versions"))
    return per_unit.where(F.col("rows") >= 2).select(
        F.lit(registry).alias("registry"), "unit_id", "rows", "distinct_versions")


def registry_duplicate_units(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Duplicate unit numbers of every registry, tagged with the registry name."""
    out = None
    for name, df in deliveries.items():
        part = duplicate_units(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def _commissioned(rows: DataFrame, technology: str) -> DataFrame:
    return rows.select("federal_state", F.lit(technology).alias("technology"),
                       month_start("date").alias("month"), "power")


def unit_additions_by_state_month(solar: DataFrame, storage: DataFrame,
                                  wind: DataFrame) -> DataFrame:
    """Newly commissioned units and their net power per federal state, technology and month.

    Storage deliveries repeat some unit numbers with another commissioning
    date; those collapse to one unit with the earliest valid date, the
    largest known power and the state of its earliest row that names one.
    Power that is missing or unparseable counts 0.
    """
    sid = clean_id("einheit_mastr_nummer")
    solar_rows = solar.where(sid.isNotNull()).select(
        F.col("bundesland").alias("federal_state"),
        parse_iso_date("inbetriebnahmedatum").alias("date"),
        clean_double("nettonennleistung").alias("power"))
    storage_rows = (storage.where(sid.isNotNull())
                    .select(sid.alias("id"), "bundesland",
                            parse_iso_or_dmy_date("inbetriebnahmedatum").alias("date"),
                            clean_double("nettonennleistung").alias("power"))
                    .groupBy("id")
                    .agg(F.min_by("bundesland", F.struct(F.col("bundesland").isNull(), F.col("date").isNull(), "date"))
                         .alias("federal_state"),
                         F.min("date").alias("date"), F.max("power").alias("power")))
    wind_rows = wind.where(sid.isNotNull()).select(
        F.col("bundesland").alias("federal_state"),
        parse_iso_or_dmy_date("datum_inbetriebnahme").alias("date"),
        parse_decimal("nettonennleistung").alias("power"))
    units = (_commissioned(solar_rows, "solar")
             .unionByName(_commissioned(storage_rows, "storage"))
             .unionByName(_commissioned(wind_rows, "wind"))
             .where(F.col("month").isNotNull()))
    agg = units.groupBy("federal_state", "technology", "month").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(exact(F.coalesce("power", F.lit(0.0)))).alias("_p"))
    return agg.select("federal_state", "technology", "month", "units",
                      round_half_even("_p", 3).alias("net_power_kw"))


# --- jobs over a landed folder ----------------------------------------------

def run_registry_duplicate_units(spark, folder: str) -> DataFrame:
    """Duplicate unit numbers in the solar, storage and wind deliveries."""
    return registry_duplicate_units(
        {name: read_table(spark, folder, _TABLE[name]) for name in REGISTRIES})


def run_unit_additions_by_state_month(spark, folder: str) -> DataFrame:
    """Monthly commissioned units per state and technology."""
    return unit_additions_by_state_month(read_table(spark, folder, "solar_units"),
                                         read_table(spark, folder, "storage_units"),
                                         read_table(spark, folder, "wind_turbines"))
