"""Storage registry jobs: plant capacities, plausibility, size classes, the
cleaned unit table, a coverage profile and mirroring a full snapshot.

A storage unit belongs to a storage plant (``spe_mastr_nummer``); the plant
export carries the usable capacity, which replaces the unit's own figure.
Batteries whose capacity per power is implausible are removed, the rest are
classed by size, and one row per unit number survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.codes import UNIT_STATUS, clean_id, decode_labels
from terrastat.functions.dates import parse_iso_or_dmy_date
from terrastat.functions.numbers import (clean_double, exact, parse_decimal, round_half_even,
                                         strip_text)
from terrastat.operators.dedup import asc, dedup_ordered
from terrastat.operators.reconcile import mirror_changes, mirror_snapshot, upsert_overwrite
from terrastat.sources.tables import read_table

BATTERY = "Batterie"
# Capacity per net power (hours) a battery must lie in, inclusive.
MIN_HOURS, MAX_HOURS = 0.1, 15.0
# Batteries above this capacity (kWh) need a positive grid operator review.
LARGE_KWH = 1000.0
# Size classes of batteries by usable capacity (kWh), closed on the right.
HOME_MAX_KWH, COMMERCIAL_MAX_KWH = 30.0, 1000.0

STORAGE_TABLE_COLUMNS = [
    "id", "category", "technology", "battery_technology", "net_power_kw",
    "usable_storage_capacity_kwh", "commissioning_date", "last_update", "status",
    "federal_state", "region", "postcode", "grid_operator_review_status",
]


# --- plant capacities ------------------------------------------------------

def plant_capacities(plants: DataFrame) -> DataFrame:
    """``(plant_id, capacity_kwh)``: per plant number the row read last (greatest record_no).

    The last row wins even when its capacity is empty, since it is the latest
    statement about that plant.
    """
    parsed = plants.where(F.col("mastr_nummer").isNotNull()).select(
        F.col("mastr_nummer").alias("plant_id"), "record_no",
        parse_decimal("nutzbare_speicherkapazitaet").alias("capacity_kwh"))
    return dedup_ordered(parsed, ["plant_id"], asc("record_no"), keep="last",
                         columns=["plant_id", "capacity_kwh"])


def attach_capacity(units: DataFrame, plants: DataFrame) -> DataFrame:
    """Every unit row with ``capacity_kwh`` taken from its plant (null if unmatched).

    Only when the plant export is empty altogether does each unit keep its own
    ``nutzbare_speicherkapazitaet``. Units without a plant number cannot
    match; they get a join key of their own that no plant has (a hash of the
    row), so they spread over all tasks instead of hashing to one, and the
    unit table is read once.
    """
    if plants.isEmpty():
        return units.withColumn("capacity_kwh", F.col("nutzbare_speicherkapazitaet"))
    caps = plant_capacities(plants)
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in units.columns])
                      .cast("string"))
    keyed = units.withColumn("_plant_key", F.coalesce(F.col("spe_mastr_nummer"), spread))
    return keyed.join(caps, keyed["_plant_key"] == caps["plant_id"], "left") \
        .drop("plant_id", "_plant_key")


# --- plausibility and size classes ----------------------------------------

def is_battery() -> Column:
    return F.coalesce(F.col("technologie") == BATTERY, F.lit(False))


def battery_ratio_ok() -> Column:
    """Battery technology, capacity and non-zero power present; capacity / power in range."""
    cap, power = F.col("capacity_kwh"), F.col("nettonennleistung")
    hours = cap / power
    return F.coalesce(
        F.col("batterietechnologie").isNotNull() & cap.isNotNull() & power.isNotNull()
        & (power != 0) & (hours >= MIN_HOURS) & (hours <= MAX_HOURS),
        F.lit(False))


def battery_size_ok() -> Column:
    """Not a large battery that failed the grid operator review (a null review passes)."""
    failed = (F.col("capacity_kwh") > LARGE_KWH) & (
        F.col("netzbetreiberpruefung_status") == "0")
    return ~F.coalesce(failed, F.lit(False))


def is_plausible() -> Column:
    """Non-batteries always pass; batteries must pass both battery rules."""
    return ~is_battery() | (battery_ratio_ok() & battery_size_ok())


def size_class() -> Column:
    """Heimspeicher, Gewerbespeicher or Grossspeicher for batteries; the technology otherwise."""
    cap = F.col("capacity_kwh")
    battery_class = (F.when(cap <= HOME_MAX_KWH, F.lit("Heimspeicher"))
                     .when(cap <= COMMERCIAL_MAX_KWH, F.lit("Gewerbespeicher"))
                     .when(cap > COMMERCIAL_MAX_KWH, F.lit("Grossspeicher")))
    return F.when(is_battery(), battery_class).otherwise(F.col("technologie"))


def storage_capacity_attach(units: DataFrame, plants: DataFrame) -> DataFrame:
    return attach_capacity(units, plants).select(
        F.col("einheit_mastr_nummer").alias("unit_id"),
        F.col("spe_mastr_nummer").alias("plant_id"),
        F.col("inbetriebnahmedatum").alias("commissioning"),
        F.col("capacity_kwh").cast("double").alias("capacity_kwh"))


def storage_plausibility(units: DataFrame, plants: DataFrame) -> DataFrame:
    return attach_capacity(units, plants).where(is_plausible()).select(
        F.col("einheit_mastr_nummer").alias("unit_id"),
        F.col("technologie").alias("technology"),
        F.col("capacity_kwh").cast("double").alias("capacity_kwh"),
        F.col("nettonennleistung").alias("net_power_kw"),
        F.col("netzbetreiberpruefung_status").alias("review_status"))


def storage_size_class(units: DataFrame, plants: DataFrame) -> DataFrame:
    return attach_capacity(units, plants).select(
        F.col("einheit_mastr_nummer").alias("unit_id"),
        F.col("capacity_kwh").cast("double").alias("capacity_kwh"),
        size_class().alias("category"))


# --- the cleaned unit table ------------------------------------------------

def table_rows(enriched: DataFrame) -> DataFrame:
    """Unit rows with capacity attached, in the table's shape, one row per trimmed unit number.

    Among rows of one unit number the kept row is: a battery before other
    technologies, then the earliest valid commissioning date, then one with a
    plant number, then one with a power figure.
    """
    uid = clean_id("einheit_mastr_nummer")
    commissioning = parse_iso_or_dmy_date("inbetriebnahmedatum")
    rows = enriched.where(uid.isNotNull()).select(
        uid.alias("id"),
        size_class().alias("category"),
        F.col("technologie").alias("technology"),
        F.col("batterietechnologie").alias("battery_technology"),
        F.col("nettonennleistung").alias("net_power_kw"),
        F.col("capacity_kwh").cast("double").alias("usable_storage_capacity_kwh"),
        commissioning.alias("commissioning_date"),
        F.date_trunc("second", F.col("datum_letzte_aktualisierung"))
        .cast("timestamp_ntz").alias("last_update"),
        decode_labels("einheit_betriebsstatus", UNIT_STATUS).alias("status"),
        F.col("bundesland").alias("federal_state"),
        strip_text("gemeindeschluessel").alias("region"),
        F.col("postleitzahl").alias("postcode"),
        F.col("netzbetreiberpruefung_status").alias("grid_operator_review_status"),
        F.col("spe_mastr_nummer").isNull().alias("_no_plant"))
    order = [~F.coalesce(F.col("technology") == BATTERY, F.lit(False)),
             *asc("commissioning_date"), F.col("_no_plant"), F.col("net_power_kw").isNull()]
    return dedup_ordered(rows, ["id"], order, keep="first", columns=STORAGE_TABLE_COLUMNS,
                         tie_break=True)


def clean_storage_units(units: DataFrame, plants: DataFrame) -> DataFrame:
    """Plausible, classified storage units, one row per trimmed unit number."""
    return table_rows(attach_capacity(units, plants).where(is_plausible()))


def sync_storage_registry(stored: DataFrame | None, units: DataFrame, plants: DataFrame,
                          mode: str, as_of: str | None = None, days: int = 10) -> DataFrame:
    """Next state of the storage table.

    ``rebuild`` replaces it; ``incremental`` upserts units changed within
    ``days`` before ``as_of`` and never deletes; ``full`` mirrors the delivery
    (insert new ids, replace ids whose last update differs at second precision,
    delete ids no longer delivered). An empty delivery changes nothing.
    """
    if mode == "incremental":
        from terrastat.plans.solar import changed_since
        units = changed_since(units, as_of, days)
    if stored is not None and units.isEmpty():
        return stored
    cleaned = clean_storage_units(units, plants)
    if mode == "rebuild" or stored is None:
        return cleaned
    if mode == "incremental":
        return upsert_overwrite(stored, cleaned, ["id"])
    return mirror_snapshot(stored, cleaned, "id", "last_update")


def storage_snapshot_changes(stored: DataFrame, units: DataFrame, plants: DataFrame) -> DataFrame:
    """Per id, what mirroring the delivery does: insert, update, unchanged or delete."""
    return mirror_changes(stored, clean_storage_units(units, plants), "id", "last_update")


def storage_mirror_snapshot(stored: DataFrame, units: DataFrame, plants: DataFrame
                             ) -> DataFrame:
    """Next state of the stored table after mirroring one full delivery.

    New ids are inserted, ids whose last update differs at second precision
    are replaced, ids the cleaned delivery no longer holds are deleted and
    the rest keep their stored row. One full outer join on the unit id; an
    empty delivery changes nothing.
    """
    return sync_storage_registry(stored, units, plants, mode="full")


def storage_coverage_profile(units: DataFrame, plants: DataFrame) -> DataFrame:
    """Rows surviving each enrichment and plausibility stage, with their share of the input."""
    enriched = attach_capacity(units, plants)
    battery, ratio_ok, size_ok = is_battery(), battery_ratio_ok(), battery_size_ok()
    plausible = ~battery | (ratio_ok & size_ok)
    uid = clean_id("einheit_mastr_nummer")
    counts = enriched.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col("capacity_kwh").isNotNull()).alias("with_capacity"),
        F.count_if(battery).alias("batteries"),
        F.count_if(battery & ratio_ok).alias("battery_ratio_ok"),
        F.count_if(battery & ratio_ok & size_ok).alias("battery_size_ok"),
        F.count_if(plausible).alias("plausible"),
        F.count_distinct(F.when(plausible, uid)).alias("unique_units"))
    stages = ["input", "with_capacity", "batteries", "battery_ratio_ok", "battery_size_ok",
              "plausible", "unique_units"]
    pairs = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"))
                      for s in stages])
    long = counts.select(F.col("input").alias("_n"), F.explode(pairs).alias("_s"))
    return long.select(
        "_s.stage", "_s.rows",
        F.when(F.col("_n") > 0,
               round_half_even(F.col("_s.rows").cast("decimal(20,0)") / F.col("_n"), 4))
        .alias("share"))


def storage_capacity_by_state(units: DataFrame, plants: DataFrame) -> DataFrame:
    """Units, usable capacity (kWh) and net power (kW) per federal state and size
    class of the cleaned storage table; missing figures count as zero."""
    cleaned = clean_storage_units(units, plants)
    agg = cleaned.groupBy("federal_state", "category").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(F.coalesce(exact(clean_double("usable_storage_capacity_kwh")),
                         exact(F.lit(0)))).alias("_kwh"),
        F.sum(F.coalesce(exact(clean_double("net_power_kw")), exact(F.lit(0)))).alias("_kw"))
    return agg.select("federal_state", "category", F.col("units").cast("long"),
                      round_half_even("_kwh", 3).alias("usable_storage_capacity_kwh"),
                      round_half_even("_kw", 3).alias("net_power_kw"))


# --- jobs over a landed folder ----------------------------------------------

def _inputs(spark, folder):
    return read_table(spark, folder, "storage_units"), read_table(spark, folder, "storage_plants")


def run_storage_capacity_attach(spark, folder: str) -> DataFrame:
    """Plant capacity attached to every storage unit row."""
    return storage_capacity_attach(*_inputs(spark, folder))


def run_storage_plausibility(spark, folder: str) -> DataFrame:
    """Storage unit rows that pass the battery plausibility rules."""
    return storage_plausibility(*_inputs(spark, folder))


def run_storage_size_class(spark, folder: str) -> DataFrame:
    """Size class of every storage unit row."""
    return storage_size_class(*_inputs(spark, folder))


def run_storage_registry_sync(spark, folder: str) -> DataFrame:
    """The cleaned storage table built from one full delivery (rebuild mode)."""
    return sync_storage_registry(None, *_inputs(spark, folder), mode="rebuild")


def run_storage_capacity_by_state(spark, folder: str) -> DataFrame:
    """Storage units, capacity and power per federal state and size class."""
    return storage_capacity_by_state(*_inputs(spark, folder))


def run_storage_coverage_profile(spark, folder: str) -> DataFrame:
    """Coverage counts per stage of a storage delivery."""
    return storage_coverage_profile(*_inputs(spark, folder))
