"""Stored daily series of the dashboard: station weather, onshore wind energy and rolling energy means.

Each run computes the series from what has been delivered and merges them into the stored tables:

- weather: new days are inserted, stored days updated where a measure differs;
- wind production: new days are inserted, stored days always overwritten, as late readings change them;
- rolling means: only new days are appended, so published means stay as they were.

Days are never deleted. A repeated run inserts nothing and leaves the tables as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.plans.energy import rolling_means_daily, wind_production
from terrastat.plans.weather import MEASURES, read_station_archives, reconciled_days, stations_of
from terrastat.sinks.stored import StoredTable

SCHEMAS = {
    "weather": ("station string, country string, date date, tlmin double, tlmax double, tl_mittel double, sh double",
                ["station", "date"]),
    "wind_production": ("area string, type string, date date, value double, trailing_year double, unit string, "
                        "readings long", ["area", "date"]),
    "rolling_means": ("area string, grain string, date date, value double", ["area", "grain", "date"]),
}
MATCHED = {"weather": "changed", "wind_production": "overwrite", "rolling_means": "keep"}


def series_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """One of the stored tables under ``folder``, kept by month."""
    return StoredTable(spark, f"{folder.rstrip('/')}/{name}", *SCHEMAS[name], F.date_format("date", "yyyy-MM"))


def station_days(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Reconciled days of all registered stations; Austrian days without any measure are left out."""
    known = stations_of(stations)
    days = reconciled_days(lines.join(known.select(F.col("station").alias("station_id")), "station_id", "left_semi"))
    return days.join(known, "station").where(
        (F.col("country") != "AT") | F.coalesce(*MEASURES.values()).isNotNull())


def sync_series(spark: SparkSession, folder: str, run: int, lines: DataFrame, stations: DataFrame,
                readings: DataFrame) -> DataFrame:
    """Bring the tables under ``folder`` up to date and report a row for each:
    ``run, table, inserted, updated, unchanged, stored``."""
    series: dict[str, Callable[[], DataFrame]] = {
        "weather": lambda: station_days(lines, stations),
        "wind_production": lambda: wind_production(readings),
        "rolling_means": lambda: rolling_means_daily(readings),
    }
    return _report(spark, [_merge(spark, folder, run, name, compute()) for name, compute in series.items()])


def import_station_archives(spark: SparkSession, folder: str, run: int, archives: str, stations: DataFrame) -> DataFrame:
    """Bring only the weather table under ``folder`` up to date, from zipped station files; reports as ``sync_series``."""
    days = station_days(read_station_archives(spark, archives), stations)
    return _report(spark, [_merge(spark, folder, run, "weather", days)])


def _merge(spark: SparkSession, folder: str, run: int, name: str, rows: DataFrame) -> tuple:
    table = series_table(spark, folder, name)
    changes = table.merge(rows, run, MATCHED[name])
    return run, name, changes.inserted, changes.updated, changes.unchanged, table.read().count()


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "run int, table string, inserted long, updated long, unchanged long, stored long")
