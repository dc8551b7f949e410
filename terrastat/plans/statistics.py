"""Statistics series: gas imports and use, CO2 concentration, emissions
inventory, renewables in transport, and PV and hydro production.

Each job takes the raw rows as its source readers deliver them (see
``terrastat.sources``), validates and reshapes them with column expressions,
and reconciles them with the stored series by its natural key. The stored
tables are small next to the cluster, but every step is a join or an
aggregation by key, so nothing runs on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.codes import decode_labels
from terrastat.functions.dates import parse_dmy_date, parse_iso_date
from terrastat.functions.numbers import exact, parse_decimal, round_half_even
from terrastat.operators.dedup import asc, dedup_ordered
from terrastat.operators.reconcile import (diff_changes, insert_missing, replace_matching,
                                           upsert_changed, upsert_rounded)
from terrastat.operators.reshape import unpivot_wide, week_of_year_date
from terrastat.operators.windows import rolling_sum_complete
from terrastat.sources.files import extract_sheet_block


# --- gas imports ---------------------------------------------------------------

GAS_IMPORT_KEY = ["Country", "import_country", "import_source", "date"]


def resolve_or_keep_label(df: DataFrame, label: str, countries: DataFrame) -> DataFrame:
    """A label equal to a country's German name sets ``import_country`` (the first
    such country by id); any other label goes to ``import_source``.

    ``countries`` has ``id`` and ``name_de`` and is reduced to one row per name.
    """
    names = countries.where(F.col("name_de").isNotNull()).groupBy("name_de") \
        .agg(F.min("id").alias("_country"))
    joined = df.join(names, df[label] == names["name_de"], "left")
    return joined.select(*df.columns, F.col("_country").alias("import_country"),
                         F.when(F.col("_country").isNull(), F.col(label)).alias("import_source")) \
        .drop(label)


def gas_import_rows(wide: DataFrame, countries: DataFrame, date_col: str | None = None,
                    country: str = "DE") -> DataFrame:
    """Long rows ``(Country, import_country, import_source, date, value)`` of a wide file.

    The first column holds ``d.M.yyyy`` dates, every other column one origin;
    empty and non-numeric cells are dropped.
    """
    date_col = date_col or wide.columns[0]
    origins = [c for c in wide.columns if c != date_col]
    long = unpivot_wide(wide.select(F.col(date_col).alias("_d"),
                                    *[F.col(f"`{c}`").cast("string").alias(c) for c in origins]),
                        ["_d"], "origin", "_v", origins)
    rows = long.select(parse_dmy_date("_d").alias("date"), "origin",
                       parse_decimal("_v").alias("value")) \
        .where(F.col("value").isNotNull() & F.col("date").isNotNull())
    rows = rows.withColumn("Country", F.lit(country))
    return resolve_or_keep_label(rows, "origin", countries).select(
        "Country", "import_country", "import_source", "date", "value")


def gas_import_records(records: DataFrame, countries: DataFrame, country: str = "DE") -> DataFrame:
    """The same rows from records ``(record_no, date, member, value)``, one for each day and origin.

    A day that is delivered again further down corrects the one before; a missing value corrects nothing.
    """
    rows = records.select("record_no", parse_dmy_date(F.trim("date")).alias("date"), F.trim("member").alias("origin"),
                          parse_decimal("value").alias("value")).where("date is not null and value is not null")
    rows = dedup_ordered(rows, ["date", "origin"], asc("record_no"), keep="last", columns=["date", "origin", "value"])
    return resolve_or_keep_label(rows.withColumn("Country", F.lit(country)), "origin", countries).select(
        "Country", "import_country", "import_source", "date", "value")


def gas_imports(wide: DataFrame, countries: DataFrame, stored: DataFrame
                ) -> tuple[DataFrame, DataFrame]:
    """``(next_state, changes)``: import rows inserted or updated by null-safe key.

    The key ``(Country, import_country, import_source, date)`` always has one
    null part, so matching is null-safe; a plain equi-join would insert every
    row again on each run.
    """
    rows = gas_import_rows(wide, countries)
    changes = diff_changes(stored, rows, GAS_IMPORT_KEY, ["value"])
    return upsert_changed(stored, rows, GAS_IMPORT_KEY, ["value"]), changes


# --- gas usage -------------------------------------------------------------------

GAS_USAGE_KEY = ["region", "period", "category"]
GAS_CATEGORY = "gas|usage"


def gas_usage_dated(rows: DataFrame, region: str = "at", source: str = "AGGM",
                    unit: str = "TWh") -> DataFrame:
    """Dated rows ``(date, variable, value)``: only ``variable = 'value'`` counts. A ``record_no`` stays."""
    return rows.where(F.col("variable") == "value").select(
        F.lit(region).alias("region"), parse_iso_date("date").alias("period"),
        F.lit(source).alias("source"), F.lit(GAS_CATEGORY).alias("category"),
        F.lit(unit).alias("unit"), parse_decimal("value").alias("value"),
        *[c for c in rows.columns if c == "record_no"]) \
        .where(F.col("period").isNotNull() & F.col("value").isNotNull())


def gas_usage_weekly(matrix: DataFrame, week_col: str | None = None, region: str = "de",
                     source: str = "Bundesnetzagentur", unit: str = "GWh") -> DataFrame:
    """Week-by-year matrix: one column of weeks, the others named by year."""
    week_col = week_col or matrix.columns[0]
    years = [c for c in matrix.columns if c != week_col and c.strip().isdigit()]
    long = unpivot_wide(matrix.select(F.col(f"`{week_col}`").alias("week"),
                                      *[F.col(f"`{y}`").cast("string").alias(y) for y in years]),
                        ["week"], "member", "value", years)
    return gas_usage_weeks(long, region, source, unit)


def gas_usage_weeks(cells: DataFrame, region: str = "de", source: str = "Bundesnetzagentur",
                    unit: str = "GWh") -> DataFrame:
    """Cells ``(week, member, value)`` of such a matrix, ``member`` being the year. A ``record_no`` stays.

    The date is 1 January plus ``7 * week - 1`` days (weeks counted from
    1 January, not ISO weeks); blank and non-numeric cells, total lines and
    members that are no year are skipped.
    """
    week, year = F.trim("week"), F.trim("member")
    return cells.where(week.rlike("^[0-9]+$") & year.rlike("^[0-9]{4}$")).select(
        F.lit(region).alias("region"), week_of_year_date(year.cast("int"), week.cast("int")).alias("period"),
        F.lit(source).alias("source"), F.lit(GAS_CATEGORY).alias("category"), F.lit(unit).alias("unit"),
        parse_decimal("value").alias("value"), *[c for c in cells.columns if c == "record_no"]) \
        .where(F.col("value").isNotNull())


def gas_usage(dated: DataFrame, matrix: DataFrame, stored: DataFrame, as_of: str) -> DataFrame:
    """:func:`gas_usage_update` of dated rows and a week-by-year matrix."""
    return gas_usage_update(gas_usage_dated(dated).unionByName(gas_usage_weekly(matrix)), stored, as_of)


def gas_usage_update(rows: DataFrame, stored: DataFrame, as_of: str) -> DataFrame:
    """Next state of the usage series: values compared and stored at 3 decimals;
    written rows get ``update = as_of`` and an empty note. Units stay as delivered
    (TWh for the dated rows, GWh for the weekly matrix). Of a repeated key the last
    record counts, or the largest value where records aren't numbered."""
    order = asc("record_no") if "record_no" in rows.columns else asc("value")
    rows = dedup_ordered(rows, GAS_USAGE_KEY, order, keep="last",
                         columns=["region", "period", "source", "category", "unit", "value"])
    return upsert_rounded(stored, rows, GAS_USAGE_KEY, "value", 3, as_of)


def gas_savings(use: DataFrame, days: DataFrame, base_year: int = 2023, indoors: float = 20.0,
                heating_limit: float = 12.0) -> DataFrame:
    """Monthly gas use beside the use that the weather explains, to tell savings from mild weather.

    ``use`` has one row per ``date`` with ``twh``, ``days`` one per station and ``date`` with ``tl_mittel``.
    A day's heating degrees are what the stations' mean lacks to ``indoors``, or 0 if it is above
    ``heating_limit``. The straight line of use over heating degrees in ``base_year`` gives the expected use;
    if that year lacks two different heating degrees, expected and saved use are null.
    """
    mean = (F.sum(exact("tl_mittel")) / F.count("tl_mittel")).cast("double")
    means = days.where("tl_mittel is not null").groupBy("date").agg(mean.alias("mean"))
    cold = F.when(F.col("mean") <= heating_limit, F.lit(indoors) - F.col("mean")).otherwise(0.0)
    both = use.join(means, "date").select("date", "twh", cold.alias("degrees"))
    varied = F.min("degrees") < F.max("degrees")
    line = both.where(F.year("date") == base_year).agg(F.when(varied, F.struct(
        F.regr_slope("twh", "degrees").alias("slope"), F.regr_intercept("twh", "degrees").alias("start")))).scalar()
    expected = line["start"] + line["slope"] * F.col("degrees")
    return (both.withColumn("expected", expected).groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count("*").alias("days"), F.sum("twh").alias("used_twh"), F.sum("expected").alias("expected_twh"))
            .withColumn("saved_twh", F.col("expected_twh") - F.col("used_twh")))


# --- CO2 concentration -------------------------------------------------------------

CUTOVER_YEAR = 1979
ICE_SOURCE = "Law Dome ice cores DE08, DE08-2 and DSS (Etheridge et al. 1996)"
MODERN_SOURCE = "NOAA Global Monitoring Laboratory, global marine surface annual mean"


def mean_by_year(samples: DataFrame, age: str, value: str, scale: int = 2) -> DataFrame:
    """``(year, mean)``: samples grouped by their age rounded half-even, mean at ``scale``."""
    return samples.groupBy(F.bround(F.col(age), 0).cast("int").alias("year")) \
        .agg(round_half_even(F.avg(exact(value)), scale).alias("mean"))


def splice_series(old: DataFrame, new: DataFrame, cutover: int,
                  old_source: str, new_source: str) -> DataFrame:
    """Years before ``cutover`` from ``old``, from ``cutover`` on from ``new``, labelled."""
    return old.where(F.col("year") < cutover).withColumn("source", F.lit(old_source)) \
        .unionByName(new.where(F.col("year") >= cutover).withColumn("source", F.lit(new_source)))


def co2_concentration(ice: DataFrame, modern: DataFrame, cutover: int = CUTOVER_YEAR
                      ) -> DataFrame:
    """One annual series ``(year, mean, source)``: ice-core means before ``cutover``,
    measured annual means from it. ``ice`` has ``air_age`` and ``co2_ppm``;
    ``modern`` has ``year`` and ``mean`` (text or number)."""
    old = mean_by_year(ice, "air_age", "co2_ppm")
    new = modern.select(F.col("year").cast("int").alias("year"),
                        parse_decimal("mean").alias("mean")).where(F.col("mean").isNotNull())
    return splice_series(old, new, cutover, ICE_SOURCE, MODERN_SOURCE)


def series_extent(series: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Rows, first and last period, and the value of the last period per key."""
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min(period).alias("first"),
        F.max(period).alias("last"), F.max_by(value, period).alias("latest"))


# --- emissions inventory -------------------------------------------------------------

# Inventory labels: federal states take the first, Austria as a whole the second.
SOURCE_STATES = "BLI 2025 (1990-2023)"
SOURCE_AUSTRIA = "OLI 2025 (1990-2024)"
NATIONAL_REGION = "Österreich"
# Sector labels and their category codes.
EMISSION_SECTORS = {
    "Gesamt": "ksg", "Energie": "ksg_energy", "Industrie": "ksg_industry",
    "Verkehr": "ksg_transport", "Gebäude": "ksg_buildings", "Landwirtschaft": "ksg_agriculture",
    "Abfallwirtschaft": "ksg_waste", "F-Gase": "ksg_fgases",
}
# The combined sector is skipped on purpose.
SKIPPED_SECTORS = ["Energie & Industrie"]
# Emission types, each kept as it is.
EMISSION_TYPES = ["Gesamt", "KSG", "EH", "EH Abgrenzung ab 2013"]
EMISSIONS_KEY = ["source", "category", "type", "year", "region"]


def emission_rejects(raw: DataFrame, region_ids: DataFrame) -> DataFrame:
    """Raw rows with ``reject_reason``: the first failing rule, or null if valid.

    Rules in order: unknown inventory source, skipped sector, value ``NA``,
    unknown region, unknown sector, unknown type. ``region_ids`` maps region
    names to ids (``name``, ``id``), a dimension of a dozen rows.
    """
    regions = region_ids.select(F.col("name").alias("_rname"), F.col("id").alias("_rid"))
    joined = raw.join(regions, F.col("Region") == F.col("_rname"), "left")
    reason = (F.when(~F.coalesce(F.col("Quelle").isin(SOURCE_STATES, SOURCE_AUSTRIA), F.lit(False)),
                     F.lit("unknown source"))
              .when(F.col("Sektor").isin(*SKIPPED_SECTORS), F.lit("skipped sector"))
              .when(F.col("Werte") == "NA", F.lit("missing value"))
              .when(F.col("_rid").isNull(), F.lit("unknown region"))
              .when(~F.coalesce(F.col("Sektor").isin(*EMISSION_SECTORS), F.lit(False)),
                    F.lit("unknown sector"))
              .when(~F.coalesce(F.col("Einteilung").isin(*EMISSION_TYPES), F.lit(False)),
                    F.lit("unknown type"))
              .when(parse_decimal("Werte").isNull(), F.lit("bad value"))
              .when(~F.coalesce(F.trim(F.col("Jahr").cast("string")).rlike("^[0-9]{4}$"),
                                F.lit(False)), F.lit("bad year")))
    return joined.withColumn("reject_reason", reason)


def emission_rows(checked: DataFrame) -> DataFrame:
    """Valid rows in the table's shape; the source label follows the region."""
    valid = checked.where(F.col("reject_reason").isNull())
    return valid.select(
        F.lit("THG").alias("gas"),
        F.when(F.col("Region") == NATIONAL_REGION, F.lit(SOURCE_AUSTRIA))
        .otherwise(F.lit(SOURCE_STATES)).alias("source"),
        F.trim(F.col("Jahr").cast("string")).cast("int").alias("year"),
        parse_dmy_date(F.trim("Datenstand")).cast("timestamp").alias("update"),
        F.bround(parse_decimal("Werte"), 0).cast("long").alias("value"),
        F.lit("AT").alias("country"),
        F.col("_rid").alias("region"),
        decode_labels("Sektor", EMISSION_SECTORS, on_miss="null").alias("category"),
        F.col("Einteilung").alias("type"))


def emission_audit(checked: DataFrame) -> DataFrame:
    """``(kind, label, rows)``: accepted rows per region, rejected rows per reason."""
    ok = checked.where(F.col("reject_reason").isNull()).groupBy("Region").count() \
        .select(F.lit("accepted").alias("kind"), F.col("Region").alias("label"), "count")
    bad = checked.where(F.col("reject_reason").isNotNull()).groupBy("reject_reason").count() \
        .select(F.lit("rejected").alias("kind"), F.col("reject_reason").alias("label"), "count")
    return ok.unionByName(bad).withColumnRenamed("count", "rows")


def emissions_inventory(raw: DataFrame, region_ids: DataFrame, stored: DataFrame
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(next_state, rejects, audit)``. Stored rows whose key occurs in the delivery
    are all replaced by the delivered rows (duplicates included)."""
    checked = emission_rejects(raw, region_ids)
    rows = emission_rows(checked)
    rejects = checked.where(F.col("reject_reason").isNotNull()).drop("_rname", "_rid")
    return replace_matching(stored, rows, EMISSIONS_KEY), rejects, emission_audit(checked)


# --- renewables in transport ---------------------------------------------------------

TRANSPORT_KEY = ["region", "period", "category"]


def transport_renewables(raw: DataFrame, stored: DataFrame, balance: str = "REN_TRA"
                         ) -> DataFrame:
    """Share of renewables in transport per country and year, upserted when changed.

    ``raw`` has ``geo``, ``TIME_PERIOD``, ``OBS_VALUE`` and ``nrg_bal``; rows of
    other balances and non-numeric values are dropped. Of a repeated key the last
    record (``record_no``) counts, or the largest value where records aren't numbered.
    """
    order = "record_no" if "record_no" in raw.columns else "OBS_VALUE"
    rows = raw.where(F.col("nrg_bal") == balance).select(
        F.col("geo").alias("region"), F.col("TIME_PERIOD").cast("string").alias("period"),
        F.lit("share_renewable").alias("category"), F.lit("Percentage").alias("unit"),
        F.lit("Eurostat").alias("source"), F.lit(None).cast("string").alias("note"),
        parse_decimal("OBS_VALUE").alias("value"),
        (F.col(order) if order == "record_no" else parse_decimal(order)).alias("_ord")) \
        .where(F.col("value").isNotNull() & F.col("region").isNotNull())
    rows = dedup_ordered(rows, TRANSPORT_KEY, asc("_ord"), keep="last").drop("_ord")
    return upsert_changed(stored, rows, TRANSPORT_KEY, ["unit", "source", "note", "value"])


# --- PV and hydro production -----------------------------------------------------------

# Spreadsheet header labels (line breaks read as spaces) and the series they feed.
PRODUCTION_BLOCKS = {"pv": "Photo- voltaik (7)", "wasserkraft": "Summe Wasser- kraft"}
PRODUCTION_KEY = ["date", "type"]


def production_months(cells: DataFrame, blocks: Mapping[str, str] = PRODUCTION_BLOCKS,
                      header_row: int = 7, sheet: str = "Erzeugung") -> DataFrame:
    """``(date, type, value)`` in TWh from the GWh blocks of ``sheet``; dates move one month forward.

    Yearly editions repeat earlier months: the newest one (greatest file name) with a number counts.
    """
    cells = cells.where(F.col("sheet") == sheet)
    parts = []
    for kind, label in blocks.items():
        block = extract_sheet_block(cells, header_row, label, "Einheit", "GWh")
        parts.append(block.select(F.add_months("date", 1).alias("date"),
                                  F.lit(kind).alias("type"),
                                  (F.col("value") / 1000.0).alias("value"), "file", "row"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return dedup_ordered(rows, PRODUCTION_KEY, [F.col("file"), -F.col("row")], keep="last",
                         columns=["date", "type", "value"])


def pv_hydro_production(cells: DataFrame, stored: DataFrame) -> DataFrame:
    """New months with their trailing twelve-month total, appended to the stored series.

    Stored months win over delivered revisions. The total is the sum of the
    month and the 11 before it in the combined series, null until 12 exist.
    ``stored`` has ``date``, ``type``, ``value``, ``trailing_year``, ``unit``.
    """
    fresh = production_months(cells)
    combined = stored.select("date", "type", "value", F.lit(0).alias("_src")).unionByName(
        fresh.select("date", "type", "value", F.lit(1).alias("_src")))
    combined = dedup_ordered(combined, PRODUCTION_KEY, [F.col("_src")], keep="first",
                             columns=["date", "type", "value"])
    combined = combined.withColumn("value", exact("value"))
    rolled = rolling_sum_complete(combined, ["type"], "date", "value", 12, "trailing_year")
    new = fresh.select("date", "type").join(rolled, PRODUCTION_KEY).select(
        "date", "type", round_half_even("value", 6).alias("value"),
        round_half_even("trailing_year", 6).alias("trailing_year"), F.lit("TWh").alias("unit"))
    return insert_missing(stored.select(*new.columns), new, PRODUCTION_KEY)
