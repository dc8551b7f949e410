"""Daily weather station series: reconciling overlapping station file
deliveries, country selections, the change set of a later delivery and
series extents.

A station file ``..._<n>.txt`` is delivery ``n``; a later delivery repeats the
last days of an earlier one with revised values, and lines may repeat within a
file. Per station and day the latest delivery wins, then the lowest line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.codes import zero_pad
from terrastat.functions.dates import parse_compact_date
from terrastat.functions.numbers import null_sentinels, parse_decimal
from terrastat.operators.dedup import asc, dedup_ordered, desc
from terrastat.sources.files import scan_zipped_csv
from terrastat.sources.tables import read_table

# Station file measures and the columns they become.
MEASURES = {"tnk": "tlmin", "txk": "tlmax", "tmk": "tl_mittel", "shk_tag": "sh"}
DAY_KEY = ["station", "date"]


def delivery_number(file_name) -> Column:
    """The ``n`` of a file named ``..._<n>.txt`` (0 if the name carries none)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.coalesce(F.regexp_extract(c, r"_([0-9]+)\.txt$", 1).try_cast("int"), F.lit(0))


def read_station_archives(spark: SparkSession, path: str) -> DataFrame:
    """Lines of zipped station files: ``station_id, mess_datum``, the measures, ``file_name`` and ``line_no``.

    An archive is named like its station file, so the number at its end tells the delivery. Station numbers get
    their leading zeros back; measures that are no number are null.
    """
    lines = scan_zipped_csv(spark, path, "produkt_klima_tag", ["STATIONS_ID", "MESS_DATUM", *(m.upper() for m in MEASURES)])
    return lines.select(
        zero_pad("STATIONS_ID", 5).alias("station_id"), F.col("MESS_DATUM").alias("mess_datum"),
        *[parse_decimal(m.upper()).alias(m) for m in MEASURES],
        F.regexp_replace(F.element_at(F.split("file", "/"), -1), r"\.zip$", ".txt").alias("file_name"), "line_no")


def parsed_days(lines: DataFrame) -> DataFrame:
    """Station file lines with a valid date, measures renamed and -999 / NaN as null.

    Columns: ``station, date, delivery, line_no`` and the four measures.
    """
    return lines.select(
        F.col("station_id").alias("station"),
        parse_compact_date("mess_datum").alias("date"),
        delivery_number("file_name").alias("delivery"),
        "line_no",
        *[null_sentinels(src).alias(dst) for src, dst in MEASURES.items()],
    ).where(F.col("date").isNotNull())


def reconciled_days(lines: DataFrame) -> DataFrame:
    """One row per station and day: the latest delivery, then the lowest line number."""
    return dedup_ordered(parsed_days(lines), DAY_KEY, [*desc("delivery"), *asc("line_no")],
                         keep="first", columns=[*DAY_KEY, *MEASURES.values()])


def stations_of(stations: DataFrame, country: str | None = None) -> DataFrame:
    """Registered station ids (and their country), optionally of one country."""
    s = stations if country is None else stations.where(F.col("country") == country)
    return s.select(F.col("station_id").alias("station"), "country").distinct()


def weather_daily(lines: DataFrame, stations: DataFrame, country: str,
                  drop_empty: bool = False) -> DataFrame:
    """Reconciled days of the registered stations of ``country``.

    Lines of other stations are removed before the deduplication shuffle (a
    semi-join to the small station list). With ``drop_empty``, days whose four
    measures are all null are dropped after the choice of row.
    """
    known = lines.join(stations_of(stations, country).select(F.col("station").alias("station_id")),
                       "station_id", "left_semi")
    days = reconciled_days(known)
    if drop_empty:
        days = days.where(F.coalesce(*[F.col(c) for c in MEASURES.values()]).isNotNull())
    return days.select(*DAY_KEY, *MEASURES.values())


def weather_daily_de(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return weather_daily(lines, stations, "DE")


def weather_daily_at(lines: DataFrame, stations: DataFrame) -> DataFrame:
    return weather_daily(lines, stations, "AT", drop_empty=True)


def delivery_days(lines: DataFrame, delivery: int) -> DataFrame:
    """Days of one delivery, lowest line number per station and day."""
    parsed = parsed_days(lines).where(F.col("delivery") == delivery)
    return dedup_ordered(parsed, DAY_KEY, asc("line_no"), keep="first",
                         columns=[*DAY_KEY, *MEASURES.values()])


def weather_delivery_changes(lines: DataFrame, stored: int = 0, new: int = 1) -> DataFrame:
    """Dry run: what applying delivery ``new`` to the days of delivery ``stored`` would change."""
    # One aggregation per station and day picks the first line of each
    # delivery, so the file lines are read and shuffled once.
    measures = list(MEASURES.values())
    parsed = parsed_days(lines)
    row = F.struct(*[F.col(m) for m in measures])

    def first_of(delivery: int):
        return F.min_by(row, F.when(F.col("delivery") == delivery, F.col("line_no")))

    days = parsed.groupBy(*DAY_KEY).agg(first_of(stored).alias("_old"),
                                        first_of(new).alias("_new"),
                                        F.max(F.col("delivery") == stored).alias("_has_old"),
                                        F.max(F.col("delivery") == new).alias("_has_new"))
    delivered = days.where(F.col("_has_new"))
    changed = sum((~F.col(f"_old.{m}").eqNullSafe(F.col(f"_new.{m}"))).cast("int")
                  for m in measures)
    has_old = F.coalesce(F.col("_has_old"), F.lit(False))
    changes = delivered.select(
        *DAY_KEY,
        F.when(~has_old, F.lit("insert")).when(changed > 0, F.lit("update"))
        .otherwise(F.lit("unchanged")).alias("action"),
        F.when(has_old, changed).otherwise(F.lit(0)).cast("int").alias("changed_fields"))
    return changes.select(*DAY_KEY, "action", "changed_fields")


def weather_series_extent(days: DataFrame) -> DataFrame:
    """Per station: number of days, first and last day, mean on the last day, missing days."""
    agg = days.groupBy("station").agg(
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("tl_mittel", "date").alias("latest_mean"))
    span = F.datediff("last_date", "first_date") + 1
    return agg.select("station", F.col("days").cast("long"), "first_date", "last_date",
                      "latest_mean", (span - F.col("days")).cast("long").alias("missing_days"))


def weather_station_gaps(days: DataFrame) -> DataFrame:
    """Per station: delivered days, missing days between the first and last, and
    the longest run of missing days with its first day (null without a gap).

    Each day looks ahead to the station's next delivered day; the window holds
    one station's days, a few thousand rows at most.
    """
    per_day = days.select("station", "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("station").orderBy("date"))
    gaps = per_day.withColumn("_next", nxt) \
        .withColumn("_gap", F.coalesce(F.datediff("_next", "date") - 1, F.lit(0)))
    agg = gaps.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("_gap").alias("missing_days"),
        F.max("_gap").alias("longest_gap_days"),
        F.min_by(F.date_add("date", 1), F.struct(-F.col("_gap"), F.col("date")))
        .alias("_start"))
    return agg.select(
        "station", F.col("days").cast("long"), F.col("missing_days").cast("long"),
        F.col("longest_gap_days").cast("long"),
        F.when(F.col("longest_gap_days") > 0, F.col("_start")).alias("longest_gap_start"))


def climate_day_counts(days: DataFrame) -> DataFrame:
    """Days per station and year that meet the usual temperature and snow marks; a missing measure meets none."""
    marks = {"frost_days": F.col("tlmin") < 0, "ice_days": F.col("tlmax") < 0, "summer_days": F.col("tlmax") >= 25,
             "hot_days": F.col("tlmax") >= 30, "tropical_nights": F.col("tlmin") >= 20, "snow_days": F.col("sh") >= 1}
    return days.groupBy("station", F.year("date").alias("year")).agg(
        F.count("*").alias("days"), *[F.count_if(mark).alias(name) for name, mark in marks.items()])


def growing_season(days: DataFrame, run: int = 6, threshold: float = 5.0, most_missing: int = 15) -> DataFrame:
    """Thermal growing season per station and year: ``season_start``, ``season_end`` and ``days`` between them.

    It starts with the year's first ``run`` consecutive days with means above ``threshold`` and ends with the
    first such run below it after the start and from July on, else with the year. Years that lack the mean of
    more than ``most_missing`` days are left out, as are years without a start.
    """
    year = F.year("date")
    means = days.where("tl_mittel is not null").select("station", "date", "tl_mittel", year.alias("year"))
    # The day run - 1 rows ahead is run - 1 days ahead only if no day between lacks a mean.
    ahead = Window.partitionBy("station", "year").orderBy("date")
    frame = ahead.rowsBetween(0, run - 1)
    whole = F.lead("date", run - 1).over(ahead) == F.date_add("date", run - 1)
    marked = means.select("station", "year", "date", (whole & (F.min("tl_mittel").over(frame) > threshold)).alias("warm"),
                          (whole & (F.max("tl_mittel").over(frame) < threshold)).alias("cold"))
    start = F.min(F.when(F.col("warm"), F.col("date"))).over(Window.partitionBy("station", "year"))
    july, january = F.make_date("year", F.lit(7), F.lit(1)), F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    length = F.datediff(january, F.make_date("year", F.lit(1), F.lit(1)))
    ends = F.col("cold") & (F.col("date") >= july) & (F.col("date") > F.col("season_start"))
    seasons = marked.withColumn("season_start", start).groupBy("station", "year", "season_start").agg(
        F.min(F.when(ends, F.col("date"))).alias("end"), F.count("*").alias("n"))
    return (seasons.where(F.col("season_start").isNotNull() & (length - F.col("n") <= most_missing))
            .select("station", "year", "season_start", F.coalesce("end", january).alias("season_end"))
            .withColumn("days", F.datediff("season_end", "season_start").cast("long")))


# --- jobs over a landed folder ----------------------------------------------

def run_weather_daily_de(spark, folder: str) -> DataFrame:
    """German station days reconciled across deliveries."""
    return weather_daily_de(read_table(spark, folder, "weather_days"),
                            read_table(spark, folder, "stations"))


def run_weather_daily_at(spark, folder: str) -> DataFrame:
    """Austrian station days with at least one measure."""
    return weather_daily_at(read_table(spark, folder, "weather_days"),
                            read_table(spark, folder, "stations"))


def run_weather_delivery_changes(spark, folder: str) -> DataFrame:
    """Change set of the second delivery against the first."""
    return weather_delivery_changes(read_table(spark, folder, "weather_days"))


def run_weather_station_gaps(spark, folder: str) -> DataFrame:
    """Missing days and the longest gap of every station's reconciled series."""
    return weather_station_gaps(reconciled_days(read_table(spark, folder, "weather_days")))


def run_weather_series_extent(spark, folder: str) -> DataFrame:
    """Extent of every station's reconciled series."""
    return weather_series_extent(reconciled_days(read_table(spark, folder, "weather_days")))


def run_climate_day_counts(spark, folder: str) -> DataFrame:
    """Frost, ice, summer, hot and snow days and tropical nights of every station and year."""
    return climate_day_counts(reconciled_days(read_table(spark, folder, "weather_days")))


def run_growing_season(spark, folder: str) -> DataFrame:
    """The growing season of every station and year."""
    return growing_season(reconciled_days(read_table(spark, folder, "weather_days")))
