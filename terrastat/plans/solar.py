"""Solar registry jobs: cleaning a delivery, incremental selection, summaries,
monthly net additions and the regional solar potential time series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.codes import (SOLAR_TYPE, UNIT_STATUS, clean_flag, clean_id,
                                       decode_labels, is_eight_digit_key)
from terrastat.functions.dates import month_start, parse_iso_date
from terrastat.functions.numbers import (clean_double, exact, parse_decimal, round_half_even,
                                         share_percent, strip_text)
from terrastat.operators.conform import scan_incremental
from terrastat.operators.reconcile import upsert_overwrite
from terrastat.operators.regions import build_region_keys, join_code_hierarchy
from terrastat.operators.reshape import with_month_spine
from terrastat.operators.windows import running_total

SOLAR_UNIT_COLUMNS = [
    "id", "country", "name", "status", "type", "orientation", "commissioning_date",
    "last_update", "shutdown_date", "power_kw", "net_power_kw", "module_count",
    "storage_installed", "federal_state", "district", "municipality", "region", "postcode",
    "grid_operator_review_status",
]


# --- monthly net additions -------------------------------------------------

def unit_events(units: DataFrame) -> DataFrame:
    """Signed events per unit: +1 unit and +power when commissioned, -1 and -power when shut down.

    Only units with an exact eight-digit municipality key and a valid ISO
    commissioning date take part. Output: ``ags_code, month, units, power``.
    """
    key = strip_text("gemeindeschluessel")
    start = parse_iso_date("inbetriebnahmedatum")
    end = parse_iso_date("datum_endgueltige_stilllegung")
    power = F.coalesce(clean_double("nettonennleistung"), F.lit(0.0))
    events = F.array(
        F.struct(month_start(start).alias("month"), F.lit(1).alias("units"), power.alias("power")),
        F.when(end.isNotNull(), F.struct(month_start(end).alias("month"), F.lit(-1).alias("units"),
                                         (-power).alias("power"))),
    )
    valid = units.where(is_eight_digit_key(key) & start.isNotNull())
    return (valid.select(key.alias("ags_code"), F.explode(events).alias("_e"))
            .where(F.col("_e").isNotNull())
            .select("ags_code", "_e.month", "_e.units", "_e.power"))


def monthly_net_deltas(units: DataFrame) -> DataFrame:
    """Net change in unit count and net power per municipality key and month.

    Power sums are exact (fixed point) and rounded half-even to 4 decimals.
    """
    ev = unit_events(units)
    agg = ev.groupBy("ags_code", "month").agg(
        F.sum("units").cast("long").alias("delta_units"),
        F.sum(exact("power")).alias("_p"))
    return agg.select(
        "ags_code",
        F.year("month").cast("int").alias("year"),
        F.month("month").cast("int").alias("month"),
        "delta_units",
        round_half_even("_p", 4).alias("delta_power_kw"))


# --- regional potential time series ----------------------------------------

def solar_potential_timeseries(units: DataFrame, regions: DataFrame, potential: DataFrame,
                               start: str, as_of: str) -> DataFrame:
    """Cumulative installed solar units and net power per German region and month end.

    Deltas are aggregated per key and month before they meet the regions, then
    fanned out to state, district and municipality by an equi-join, summed per
    region and month, placed on a dense month-end calendar and accumulated.
    Deltas before ``start`` open the series; deltas after the calendar are
    ignored. Shares of rooftop potential and roof count are 0.0 where the
    denominator is not positive.
    """
    ev = unit_events(units)
    first = F.trunc(F.lit(start).cast("date"), "month")
    month = F.greatest(F.col("month"), first)
    deltas = (ev.groupBy("ags_code", month.alias("month"))
              .agg(F.sum("units").cast("long").alias("units"),
                   F.sum(exact("power")).alias("power")))
    keys = build_region_keys(regions)
    per_region = (join_code_hierarchy(deltas, keys)
                  .groupBy("region", F.last_day("month").alias("date"))
                  .agg(F.sum("units").alias("units"), F.sum("power").alias("power")))
    spine = with_month_spine(keys.select("region").distinct(), start, as_of)
    series = (spine.join(per_region, ["region", "date"], "left")
              .select("region", "date",
                      F.coalesce("units", F.lit(0)).cast("long").alias("units_count"),
                      F.coalesce("power", exact(F.lit(0))).alias("power")))
    series = running_total(series, ["region"], "date", ["units_count", "power"])
    pot = potential.groupBy("region").agg(
        F.max(clean_double("potential")).alias("potential"),
        F.max("roofs_count").alias("roofs_count"))
    out = series.join(pot, "region", "left").select(
        "region", "date", F.col("units_count").cast("long").alias("units_count"),
        round_half_even("power", 4).alias("net_power_kw"),
        F.coalesce("potential", F.lit(0.0)).alias("_pot"),
        F.coalesce("roofs_count", F.lit(0)).alias("_roofs"))
    return out.select(
        "region", "date", "units_count", "net_power_kw",
        share_percent("net_power_kw", "_pot").alias("net_potential_share"),
        share_percent(F.col("units_count").cast("double"), "_roofs").alias("roofs_solar_share"))


def sync_solar_potential(stored: DataFrame, series: DataFrame) -> DataFrame:
    """Next state of the stored series: new (region, date) rows added, existing ones overwritten."""
    return upsert_overwrite(stored, series, ["region", "date"])


# --- registry delivery -----------------------------------------------------

def clean_solar_units(units: DataFrame) -> DataFrame:
    """One cleaned unit row per delivery row with a non-empty unit number."""
    uid = clean_id("einheit_mastr_nummer")
    return units.where(uid.isNotNull()).select(
        uid.alias("id"),
        F.lit("DE").alias("country"),
        F.col("name_stromerzeugungseinheit").alias("name"),
        decode_labels("einheit_betriebsstatus", UNIT_STATUS).alias("status"),
        decode_labels("art_der_solaranlage", SOLAR_TYPE).alias("type"),
        F.col("hauptausrichtung").alias("orientation"),
        parse_iso_date("inbetriebnahmedatum").alias("commissioning_date"),
        F.col("datum_letzte_aktualisierung").cast("date").alias("last_update"),
        parse_iso_date("datum_endgueltige_stilllegung").alias("shutdown_date"),
        parse_decimal("bruttoleistung").alias("power_kw"),
        F.col("nettonennleistung").alias("net_power_kw"),
        F.floor(parse_decimal("anzahl_module")).cast("long").alias("module_count"),
        clean_flag("speicher_am_gleichen_ort").alias("storage_installed"),
        F.col("bundesland").alias("federal_state"),
        F.col("landkreis").alias("district"),
        F.col("gemeinde").alias("municipality"),
        strip_text("gemeindeschluessel").alias("region"),
        F.col("postleitzahl").alias("postcode"),
        F.col("netzbetreiberpruefung_status").alias("grid_operator_review_status"),
    )


def changed_since(units: DataFrame, as_of: str, days: int = 10,
                  column: str = "datum_letzte_aktualisierung") -> DataFrame:
    """Delivery rows changed at or after midnight of ``as_of - days`` (no upper bound).

    The bound is a wall-clock literal, so it is pushed into the Parquet scan.
    """
    return scan_incremental(units, [column], as_of, days)


def solar_incremental_window(units: DataFrame, as_of: str, days: int = 10) -> DataFrame:
    """Ids and change times of the units a daily incremental run must upsert."""
    recent = changed_since(units, as_of, days)
    uid = clean_id("einheit_mastr_nummer")
    return recent.where(uid.isNotNull()).select(
        uid.alias("id"), F.col("datum_letzte_aktualisierung").alias("last_update"))


def sync_solar_registry(stored: DataFrame | None, units: DataFrame, mode: str,
                        as_of: str | None = None, days: int = 10) -> tuple[DataFrame, DataFrame]:
    """Next state of the solar unit table and the rows written.

    ``rebuild`` replaces the table; ``full`` overwrites every delivered id and
    inserts new ones, deleting none; ``incremental`` does the same for units
    changed within ``days`` before ``as_of``.
    """
    if mode == "incremental":
        units = changed_since(units, as_of, days)
    written = clean_solar_units(units)
    if mode == "rebuild" or stored is None:
        return written, written
    return upsert_overwrite(stored, written, ["id"]), written


def solar_units_by_state_type(units: DataFrame) -> DataFrame:
    """Units and net power per federal state, decoded plant type and status."""
    uid = clean_id("einheit_mastr_nummer")
    rows = units.where(uid.isNotNull()).select(
        F.col("bundesland").alias("federal_state"),
        decode_labels("art_der_solaranlage", SOLAR_TYPE).alias("type"),
        decode_labels("einheit_betriebsstatus", UNIT_STATUS).alias("status"),
        clean_double("nettonennleistung").alias("p"))
    agg = rows.groupBy("federal_state", "type", "status").agg(
        F.count(F.lit(1)).alias("units"), F.sum(exact("p")).alias("p"))
    return agg.select("federal_state", "type", "status", "units",
                      F.coalesce(round_half_even("p", 3), F.lit(0.0)).alias("net_power_kw"))


# --- jobs over a landed folder ----------------------------------------------

POTENTIAL_START = "2023-01-31"
POTENTIAL_AS_OF = "2025-01-15"
INCREMENTAL_AS_OF = "2024-12-31"


def run_solar_potential_timeseries(spark, folder: str) -> DataFrame:
    """Monthly solar potential series from 2023-01-31 for the run of 2025-01-15."""
    from terrastat.sources.tables import read_table
    return solar_potential_timeseries(read_table(spark, folder, "solar_units"),
                                      read_table(spark, folder, "regions"),
                                      read_table(spark, folder, "solar_potential"),
                                      POTENTIAL_START, POTENTIAL_AS_OF)


def run_monthly_net_deltas(spark, folder: str) -> DataFrame:
    """Net monthly unit and power changes per municipality key."""
    from terrastat.sources.tables import read_table
    return monthly_net_deltas(read_table(spark, folder, "solar_units"))


def run_solar_registry_sync(spark, folder: str) -> DataFrame:
    """The cleaned solar unit table from one full delivery (rebuild mode)."""
    from terrastat.sources.tables import read_table
    state, _ = sync_solar_registry(None, read_table(spark, folder, "solar_units"), "rebuild")
    return state


def run_solar_incremental_window(spark, folder: str) -> DataFrame:
    """Units a daily run on 2024-12-31 with a 10-day look-back must upsert."""
    from terrastat.sources.tables import read_table
    return solar_incremental_window(read_table(spark, folder, "solar_units"), INCREMENTAL_AS_OF, 10)


def run_solar_units_by_state_type(spark, folder: str) -> DataFrame:
    """Dashboard summary of units and net power per state, type and status."""
    from terrastat.sources.tables import read_table
    return solar_units_by_state_type(read_table(spark, folder, "solar_units"))
