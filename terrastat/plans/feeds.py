"""Jobs over the smaller feeds, which land as raw records (see ``terrastat.sources.records``).

Each ``update_*`` function takes the records delivered so far and the stored table, and returns the table's
next state; a repeated run changes nothing. Of a key that a feed delivers repeatedly, the last record counts.
The ``run_*`` functions build the tables from a landed folder, with nothing stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.operators.dedup import asc, dedup_ordered
from terrastat.plans import content, statistics, weather
from terrastat.sources.files import commented_csv_rows, text_table_rows
from terrastat.sources.records import feed_lines, feed_members, feed_objects
from terrastat.sources.tables import read_table

GAS_IMPORTS = "Country string, import_country string, import_source string, date date, value double"
GAS_USAGE = ("region string, period date, source string, category string, unit string, value double, `update` date, "
             "note string")
EMISSIONS = ("gas string, source string, year int, `update` timestamp, value long, country string, region string, "
             "category string, type string")
TRANSPORT = "region string, period string, category string, unit string, source string, note string, value double"
PRODUCTION = "date date, type string, value double, trailing_year double, unit string"
NEWS = ("slack_message_id string, status string, author string, sites string, "
        "translations array<struct<languages_code:string,text:string>>")
DONATIONS = "organisation string, year long, euros long"

#: Ice cores whose samples are used, and the fields of their lines.
ICE_CORES = ["DE08", "DE08-2", "DSS"]
ICE_FIELDS = ["core", "sample", "analysed", "depth", "ice_age", "air_age", "co2_ppm"]
EMISSION_FIELDS = ["Region", "Schadstoff", "Einheit", "Sektor", "Einteilung", "Quelle", "Datenstand", "Jahr", "Werte"]


def nothing_stored(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def update_gas_imports(records: DataFrame, stored: DataFrame) -> DataFrame:
    """German gas imports per day and origin, a country or another source."""
    countries = feed_objects(records, "countries", "id string, name_de string")
    rows = statistics.gas_import_records(feed_members(records, "gas_imports", "date"), countries)
    return statistics.upsert_changed(stored, rows, statistics.GAS_IMPORT_KEY, ["value"])


def update_gas_usage(records: DataFrame, stored: DataFrame, as_of: str) -> DataFrame:
    """Gas use per day (Austria) and week (Germany); changed rows are stamped ``as_of``."""
    dated = feed_objects(records, "gas_usage_at", "date string, variable string, value string")
    rows = statistics.gas_usage_dated(dated).unionByName(
        statistics.gas_usage_weeks(feed_members(records, "gas_usage_de", "week")))
    return statistics.gas_usage_update(rows, stored, as_of)


def gas_savings(records: DataFrame, lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Austrian gas use per month against the use that its temperatures explain (see ``statistics.gas_savings``)."""
    use = statistics.gas_usage_dated(feed_objects(records, "gas_usage_at", "date string, variable string, value string"))
    latest = dedup_ordered(use, ["period"], asc("record_no"), keep="last", columns=["period", "value"])
    return statistics.gas_savings(latest.select(F.col("period").alias("date"), F.col("value").alias("twh")),
                                  weather.weather_daily_at(lines, stations))


def co2_series(records: DataFrame) -> DataFrame:
    """One CO2 value a year: ice core means before 1979, measured means from then on."""
    ice = text_table_rows(feed_lines(records, "co2_ice"), ICE_FIELDS, ICE_CORES)
    modern = commented_csv_rows(feed_lines(records, "co2_modern"), ["year", "mean"])
    modern = dedup_ordered(modern, ["year"], asc("record_no"), keep="last", columns=["year", "mean"])
    return statistics.co2_concentration(ice, modern)


def emission_regions(regions: DataFrame) -> DataFrame:
    """``name`` and ``id`` of the Austrian states and, under the country's code, of Austria as a whole."""
    states = regions.where("country = 'AT' and layer = 'state' and name is not null").groupBy("name").agg(F.min("id").alias("id"))
    return states.union(regions.sparkSession.createDataFrame([(statistics.NATIONAL_REGION, "AT")], "name string, id string"))


def emission_deliveries(records: DataFrame) -> DataFrame:
    fields = feed_objects(records, "emissions", ", ".join(f"`{c}` string" for c in EMISSION_FIELDS))
    return fields.select(*[F.trim(c).alias(c) for c in EMISSION_FIELDS])


def update_emissions(records: DataFrame, regions: DataFrame, stored: DataFrame) -> DataFrame:
    """Greenhouse gas emissions: all stored rows of a delivered key give way to the delivered ones."""
    return statistics.emissions_inventory(emission_deliveries(records), emission_regions(regions), stored)[0]


def update_transport(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Share of renewable energy in transport per country and year."""
    fields = "geo string, TIME_PERIOD string, OBS_VALUE string, nrg_bal string"
    return statistics.transport_renewables(feed_objects(records, "statistics", fields), stored)


def update_news(records: DataFrame, stored: DataFrame) -> DataFrame:
    """News items with the next approved message published."""
    messages = feed_objects(records, "messages", (
        "ts string, user string, text string, attachments array<struct<text:string,fallback:string,pretext:string>>, "
        "reactions array<struct<name:string,count:long>>")).withColumn("channel", F.lit("news"))
    return content.news_publication(messages, stored, feed_objects(records, "profiles", "user string, email string"),
                                    feed_objects(records, "users", "id string, email string"))


def latest_ledgers(records: DataFrame) -> DataFrame:
    """The last ledger fetched for each organisation and year."""
    ledgers = feed_objects(records, "ledgers", (
        "organisation string, year long, accountBalances array<struct<account:long,balance:string>>"))
    return dedup_ordered(ledgers, ["organisation", "year"], asc("record_no"), keep="last",
                         columns=["organisation", "year", "accountBalances"])


def update_donations(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Whole euros donated per organisation and year."""
    return content.donation_totals(latest_ledgers(records), stored)[0]


# --- jobs over a landed folder ----------------------------------------------

def run_gas_imports(spark: SparkSession, folder: str) -> DataFrame:
    """German gas imports per day and origin."""
    return update_gas_imports(read_table(spark, folder, "raw_records"), nothing_stored(spark, GAS_IMPORTS))


def run_gas_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Gas use of two countries, stamped with the last period delivered."""
    table = update_gas_usage(read_table(spark, folder, "raw_records"), nothing_stored(spark, GAS_USAGE), "1970-01-01")
    return table.withColumn("update", F.max("period").over(Window.partitionBy("category")))


def run_gas_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly Austrian gas use, expected use and savings."""
    return gas_savings(*(read_table(spark, folder, name) for name in ("raw_records", "weather_days", "stations")))


def run_co2_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The spliced annual CO2 series."""
    return co2_series(read_table(spark, folder, "raw_records"))


def run_emissions_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The emissions table."""
    return update_emissions(read_table(spark, folder, "raw_records"), read_table(spark, folder, "regions"),
                            nothing_stored(spark, EMISSIONS))


def run_emissions_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered emission rows that fail a rule, with the first rule that each fails."""
    checked = statistics.emission_rejects(emission_deliveries(read_table(spark, folder, "raw_records")),
                                          emission_regions(read_table(spark, folder, "regions")))
    return checked.where("reject_reason is not null").select(*EMISSION_FIELDS, "reject_reason")


def run_transport_renewables(spark: SparkSession, folder: str) -> DataFrame:
    """Renewables in transport per country and year."""
    return update_transport(read_table(spark, folder, "raw_records"), nothing_stored(spark, TRANSPORT))


def run_pv_hydro_production(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly photovoltaic and hydro energy with its trailing twelve-month total."""
    return statistics.pv_hydro_production(read_table(spark, folder, "balance_cells"), nothing_stored(spark, PRODUCTION))


def run_news_publication(spark: SparkSession, folder: str) -> DataFrame:
    """The first news item: the earliest approved message."""
    return update_news(read_table(spark, folder, "raw_records"), nothing_stored(spark, NEWS))


def run_donation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Donations per organisation and year."""
    return update_donations(read_table(spark, folder, "raw_records"), nothing_stored(spark, DONATIONS))
