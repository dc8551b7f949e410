"""Import of storage registry files into the stored unit table.

A delivery has a CSV export of the units and XML shards with the capacities of the storage plants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numbers import parse_decimal
from terrastat.operators.conform import conform_schema, resolve_aliases
from terrastat.plans.solar import changed_since
from terrastat.plans.storage import storage_coverage_profile, sync_storage_registry
from terrastat.session import work_dir
from terrastat.sinks.versioned import complete_versions, read_latest, replace_table
from terrastat.sources.files import scan_xml_records

UNIT_COLUMNS = [
    "einheit_mastr_nummer", "spe_mastr_nummer", "technologie", "batterietechnologie", "nettonennleistung",
    "nutzbare_speicherkapazitaet", "netzbetreiberpruefung_status", "einheit_betriebsstatus", "inbetriebnahmedatum",
    "datum_letzte_aktualisierung", "bundesland", "gemeindeschluessel", "postleitzahl",
]
PLANT_RECORD, PLANT_ID, PLANT_CAPACITY = "AnlageStromSpeicher", "MaStRNummer", "NutzbareSpeicherkapazitaet"
STORED = ("id string, category string, technology string, battery_technology string, net_power_kw double, "
          "usable_storage_capacity_kwh double, commissioning_date date, last_update timestamp_ntz, status string, "
          "federal_state string, region string, postcode string, grid_operator_review_status string")


def read_unit_export(spark: SparkSession, path: str) -> DataFrame:
    """Units of CSV exports, whose columns are named like ``einheit_mastr_nummer`` or ``EinheitMastrNummer``.

    Optional columns that are missing become null; without the unit number an export is refused.
    """
    names = {c: [c, "".join(part.capitalize() for part in c.split("_"))] for c in UNIT_COLUMNS}
    rows = resolve_aliases(spark.read.option("header", True).csv(path), names, id_target=UNIT_COLUMNS[0])
    rows = conform_schema(rows, {c: c for c in UNIT_COLUMNS}, required=UNIT_COLUMNS[:1])
    return (rows.withColumns({c: parse_decimal(c) for c in ("nettonennleistung", "nutzbare_speicherkapazitaet")})
            .withColumn("datum_letzte_aktualisierung", F.col("datum_letzte_aktualisierung").try_cast("timestamp_ntz")))


def read_plant_shards(spark: SparkSession, path: str) -> DataFrame:
    """Plant numbers and capacities of UTF-16 XML shards; ``record_no`` orders them by file name and position."""
    found = scan_xml_records(spark, path, PLANT_RECORD, [PLANT_ID, PLANT_CAPACITY], key=PLANT_ID)
    return found.select(F.struct("file", "ordinal").alias("record_no"), F.col(PLANT_ID).alias("mastr_nummer"),
                        F.col(PLANT_CAPACITY).alias("nutzbare_speicherkapazitaet"))


def stored_units(spark: SparkSession, store: str) -> DataFrame:
    """The stored unit table, empty before the first import."""
    return read_latest(spark, f"{store}/storage_units", STORED)


def import_storage_delivery(spark: SparkSession, exports: str, shards: str, store: str, mode: str,
                            as_of: str | None = None, days: int = 10) -> DataFrame:
    """Bring the unit table under ``store`` up to date and return the log: ``mode, stage, rows, share``.

    ``mode`` is ``rebuild``, ``full`` or ``incremental``, as in ``storage.sync_storage_registry``. The log counts the
    units that reach each stage of cleaning, then those stored. Every import writes a new snapshot, so a failure
    leaves the table as it was; an export without rows writes none.
    """
    work_dir(spark)
    units, plants = read_unit_export(spark, exports), read_plant_shards(spark, shards).checkpoint()
    if mode == "incremental":
        units = changed_since(units, as_of, days)
    units = units.checkpoint()
    if not units.isEmpty():
        before = stored_units(spark, store) if complete_versions(spark, f"{store}/storage_units") else None
        replace_table(spark, sync_storage_registry(before, units, plants, mode, as_of, days), f"{store}/storage_units")
    after = stored_units(spark, store).agg(F.lit("stored").alias("stage"), F.count("*").alias("rows"),
                                           F.lit(None).cast("double").alias("share"))
    return storage_coverage_profile(units, plants).unionByName(after).select(F.lit(mode).alias("mode"), "stage", "rows", "share")
