"""Wind registry import: validation with a quarantine, reprojection, decoding,
and the audit and capacity reports built on the same validation.

Every row gets the first rule it fails, as one ordered ``when`` chain, so the
accepted and quarantined rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.functions.codes import WIND_STATUS, decode_labels, zero_pad
from terrastat.functions.dates import parse_iso_or_dmy_date
from terrastat.functions.geo import utm_to_wgs84
from terrastat.functions.numbers import exact, parse_decimal, round_half_even, strip_text
from terrastat.operators.conform import conform_schema
from terrastat.operators.ownership import tag_owner
from terrastat.operators.proximity import group_nearby
from terrastat.session import scratch_path, work_dir
from terrastat.sinks.versioned import replace_table
from terrastat.sources.files import latest_snapshot_path
from terrastat.sources.tables import read_table

# Northings above this cannot be projected (they lie beyond the pole).
MAX_NORTHING = 10_000_000.0

REJECT_ID = "Invalid ID"
REJECT_MISSING_XY = "Missing projected coordinates"
REJECT_TRANSFORM = "Coordinate transform failed"
REJECT_LATLON = "Invalid transformed lat/lon"
REJECT_POWER = "Invalid or missing net power"

WIND_TABLE_COLUMNS = [
    "id", "name", "country", "status", "lat", "lon", "power_kw", "net_power_kw",
    "commissioning_date", "last_update", "shutdown_date", "height", "rotor_diameter",
    "federal_state", "district", "municipality", "region",
]


def valid_turbine_id(c: Column) -> Column:
    """Registry turbine numbers start with ``SEE9`` and hold only letters and digits."""
    return F.coalesce(c.rlike(r"^SEE9[\p{L}\p{N}]*$"), F.lit(False))


def validated(turbines: DataFrame) -> DataFrame:
    """Turbine rows with parsed fields, ``lon``/``lat`` and ``reject_reason`` (null if valid)."""
    tid = strip_text("einheit_mastr_nummer")
    x, y = parse_decimal("x_25832"), parse_decimal("y_25832")
    base = turbines.select(
        "*", tid.alias("_id"), x.alias("_x"), y.alias("_y"),
        parse_decimal("nettonennleistung").alias("_power"))
    projectable = (F.col("_x").isNotNull() & F.col("_y").isNotNull()
                   & (F.col("_y") <= MAX_NORTHING))
    with_point = base.withColumn("_p", F.when(projectable, utm_to_wgs84("_x", "_y")))
    lat, lon = F.col("_p.lat"), F.col("_p.lon")
    bad_latlon = (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
                  | (F.abs(lat) > 90) | (F.abs(lon) > 180))
    reason = (F.when(~valid_turbine_id(F.col("_id")), F.lit(REJECT_ID))
              .when(F.col("_x").isNull() | F.col("_y").isNull(), F.lit(REJECT_MISSING_XY))
              .when(F.col("_y") > MAX_NORTHING, F.lit(REJECT_TRANSFORM))
              .when(bad_latlon, F.lit(REJECT_LATLON))
              .when(F.coalesce(F.col("_power") <= 0, F.lit(True)), F.lit(REJECT_POWER)))
    return with_point.withColumn("reject_reason", reason)


def turbine_rows(valid: DataFrame) -> DataFrame:
    """The turbine table columns from validated rows."""
    return valid.select(
        F.col("_id").alias("id"),
        F.col("name_windpark").alias("name"),
        F.lit("DE").alias("country"),
        decode_labels("einheit_betriebsstatus", WIND_STATUS, on_miss="default", default=0)
        .cast("long").alias("status"),
        F.col("_p.lat").alias("lat"),
        F.col("_p.lon").alias("lon"),
        F.col("_power").alias("power_kw"),
        F.col("_power").alias("net_power_kw"),
        parse_iso_or_dmy_date("datum_inbetriebnahme").alias("commissioning_date"),
        F.coalesce(parse_iso_or_dmy_date("datum_genehmigung"),
                   parse_iso_or_dmy_date("datum_antrag")).alias("last_update"),
        parse_iso_or_dmy_date("datum_endgueltige_stilllegung").alias("shutdown_date"),
        parse_decimal("nabenhoehe").alias("height"),
        parse_decimal("rotordurchmesser").alias("rotor_diameter"),
        F.col("bundesland").alias("federal_state"),
        F.col("landkreis").alias("district"),
        F.col("gemeinde").alias("municipality"),
        zero_pad("ags_gemeinde", 8).alias("region"),
    )


def wind_registry_import(turbines: DataFrame, ownership: DataFrame | None = None) -> DataFrame:
    """The rebuilt turbine table: one row per valid turbine.

    With ``ownership`` (``owner_row``, ``owner``, ``unit_id``) each turbine also
    gets ``region_owner``, the first owner listing it.
    """
    rows = turbine_rows(validated(turbines).where(F.col("reject_reason").isNull()))
    return rows if ownership is None else tag_owner(rows, ownership)


def wind_quarantine(turbines: DataFrame) -> DataFrame:
    """Rejected raw rows with the first rule each failed."""
    return (validated(turbines).where(F.col("reject_reason").isNotNull())
            .select(*turbines.columns, "reject_reason"))


def wind_reject_audit(turbines: DataFrame) -> DataFrame:
    """Accepted rows per federal state and rejected rows per reason, in one aggregation."""
    return reject_counts(validated(turbines))


def reject_counts(checked: DataFrame) -> DataFrame:
    """The same of validated rows."""
    accepted = F.col("reject_reason").isNull()
    return checked.groupBy(
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(accepted, F.col("bundesland")).otherwise(F.col("reject_reason")).alias("label"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def wind_capacity_by_state(turbines: DataFrame) -> DataFrame:
    """Operating turbines with a valid id and positive power, per federal state."""
    power = parse_decimal("nettonennleistung")
    counted = turbines.where(
        valid_turbine_id(strip_text("einheit_mastr_nummer")) & (power > 0)
        & (F.col("einheit_betriebsstatus") == "In Betrieb"))
    agg = counted.groupBy(F.col("bundesland").alias("federal_state")).agg(
        F.count(F.lit(1)).alias("turbines"),
        F.sum(exact(power)).alias("_kw"),
        F.avg(parse_decimal("nabenhoehe")).alias("_hub"))
    return agg.select(
        "federal_state", "turbines",
        round_half_even(F.col("_kw") / 1000, 3).alias("net_power_mw"),
        round_half_even("_hub", 1).alias("mean_hub_height_m"))


def wind_project_durations(turbines: DataFrame) -> DataFrame:
    """Median days from application to permit and from permit to operation, per federal state and year of
    commissioning. Dates that are missing or in reverse order stay out of a median, not out of ``turbines``."""
    applied, permitted, running = (parse_iso_or_dmy_date(c) for c in (
        "datum_antrag", "datum_genehmigung", "datum_inbetriebnahme"))

    def median_days(start: Column, end: Column) -> Column:
        days = F.datediff(end, start)
        return F.median(F.when(days >= 0, days)).cast("double")

    return turbines.where(running.isNotNull()).groupBy(F.col("bundesland").alias("federal_state"), F.year(running).alias("year")).agg(
        F.count("*").alias("turbines"), median_days(applied, permitted).alias("median_permit_days"),
        median_days(permitted, running).alias("median_build_days"))


def turbine_farms(turbines: DataFrame, distance: float = 1000.0) -> DataFrame:
    """``einheit_mastr_nummer``, ``farm``, ``site`` and ``net_power_kw`` of every turbine with usable coordinates.

    A farm holds turbines at most ``distance`` metres apart, or linked by a chain of such turbines, whatever their
    names or status. ``farm`` is its smallest turbine number, ``site`` the grid cell that tells farms apart even
    if a number was given twice. Power that is missing, unreadable or negative counts as 0.
    """
    power = parse_decimal("nettonennleistung")
    placed = turbines.select(
        "einheit_mastr_nummer", parse_decimal("x_25832").alias("x"), parse_decimal("y_25832").alias("y"),
        F.when(power > 0, power).otherwise(0.0).alias("net_power_kw")).where(F.col("y") <= MAX_NORTHING)
    grouped = group_nearby(placed, distance).withColumnRenamed("group", "site")
    farms = grouped.groupBy("site").agg(F.min("einheit_mastr_nummer").alias("farm"))
    return grouped.join(farms, "site").select("einheit_mastr_nummer", "farm", "site", "net_power_kw")


def wind_farms(turbines: DataFrame, path: str) -> DataFrame:
    """Write the farm of each turbine to ``path``, a new folder, and return size and power of every farm."""
    turbine_farms(turbines).write.parquet(path)
    return turbines.sparkSession.read.parquet(path).groupBy("site", "farm").agg(
        F.count("*").alias("turbines"), F.sum(exact("net_power_kw")).cast("double").alias("net_power_kw")).drop("site")


# Columns of a registry export; files without one of the optional columns leave it null.
EXPORT_COLUMNS = [
    "einheit_mastr_nummer", "x_25832", "y_25832", "nettonennleistung", "name_windpark", "einheit_betriebsstatus",
    "datum_inbetriebnahme", "datum_genehmigung", "datum_antrag", "datum_endgueltige_stilllegung", "nabenhoehe",
    "rotordurchmesser", "bundesland", "landkreis", "gemeinde", "ags_gemeinde",
]


def import_newest_export(spark, exports: str, store: str) -> DataFrame:
    """Rebuild the stored turbine table from the newest CSV export and return the counts for the log.

    ``exports`` is a pattern of export files, of which the greatest name is read. Under ``store``, ``turbines``
    gets the valid turbines and ``quarantine`` the rejected rows with their reason, each as a new snapshot
    (:func:`terrastat.sinks.versioned.read_latest`). The turbine table is switched last, so a failure on the
    way leaves the one before in place. An export without a valid turbine is taken for broken and raises.
    """
    path = latest_snapshot_path(spark, exports)
    if path is None:
        raise FileNotFoundError(f"no export matches {exports}")
    rows = conform_schema(spark.read.option("header", True).csv(path), {c: c for c in EXPORT_COLUMNS},
                          required=EXPORT_COLUMNS[:4])
    work_dir(spark)
    checked = validated(rows).checkpoint()
    valid = checked.where("reject_reason is null")
    if valid.isEmpty():
        raise ValueError(f"no valid turbine in {path}")
    replace_table(spark, checked.where("reject_reason is not null").select(*EXPORT_COLUMNS, "reject_reason"), f"{store}/quarantine")
    replace_table(spark, turbine_rows(valid), f"{store}/turbines")
    return reject_counts(checked)


# --- jobs over a landed folder ----------------------------------------------

def run_wind_registry_import(spark, folder: str) -> DataFrame:
    """The turbine table rebuilt from the landed export."""
    return wind_registry_import(read_table(spark, folder, "wind_turbines"))


def run_wind_reject_audit(spark, folder: str) -> DataFrame:
    """Accepted and rejected counts of the landed export."""
    return wind_reject_audit(read_table(spark, folder, "wind_turbines"))


def run_wind_capacity_by_state(spark, folder: str) -> DataFrame:
    """Operating wind capacity per federal state."""
    return wind_capacity_by_state(read_table(spark, folder, "wind_turbines"))


def run_wind_project_durations(spark, folder: str) -> DataFrame:
    """How long wind projects took, per federal state and year."""
    return wind_project_durations(read_table(spark, folder, "wind_turbines"))


def run_wind_farms(spark, folder: str) -> DataFrame:
    """Turbines grouped into wind farms; the farm of each turbine lands under the session's work folder."""
    return wind_farms(read_table(spark, folder, "wind_turbines"), scratch_path(spark, "turbine-farms"))
