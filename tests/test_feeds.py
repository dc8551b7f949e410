"""Jobs over raw records, on made-up records: corrections further down, broken bodies and repeated runs."""

import json

from pyspark.sql import functions as F

from terrastat.plans import content, feeds, share, statistics
from tests.compare import assert_same


def records(spark, *rows):
    return spark.createDataFrame([(n, feed, body if isinstance(body, str) else json.dumps(body)) for n, (feed, body) in enumerate(rows)],
                                 "record_no long, feed string, body string")


def test_gas_imports_take_the_last_correction(spark):
    raw = records(
        spark, ("countries", {"id": "b", "name_de": "Norwegen"}), ("countries", {"id": "a", "name_de": "Norwegen"}),
        ("countries", {"id": "c", "name_de": None}), ("gas_imports", {"date": "01.02.2024", "Norwegen": 5, "LNG": 1.5}),
        ("gas_imports", {"date": "01.02.2024", "Norwegen": 4, "LNG": None}), ("gas_imports", "{broken"),
        ("gas_imports", {"date": "2.2.2024", "Neuland": "7,5"}), ("gas_imports", {"date": "soon", "LNG": 1}))
    stored = feeds.update_gas_imports(raw.where("record_no < 4"), feeds.nothing_stored(spark, feeds.GAS_IMPORTS))
    for _ in range(2):  # the second run changes nothing
        stored = feeds.update_gas_imports(raw, stored)
        assert {(r.import_country, r.import_source, str(r.date), r.value) for r in stored.collect()} == {
            ("a", None, "2024-02-01", 4.0), (None, "LNG", "2024-02-01", 1.5), (None, "Neuland", "2024-02-02", 7.5)}
        assert stored.count() == 3


def test_gas_usage_stamps_only_changed_rows(spark):
    raw = records(spark, ("gas_usage_at", {"date": "2024-01-01", "variable": "value", "value": "9"}),
                  ("gas_usage_at", {"date": "2024-01-02", "variable": "value", "value": "2.0004"}),
                  ("gas_usage_at", {"date": "2024-01-01", "variable": "value", "value": "1"}),
                  ("gas_usage_at", {"date": "2024-01-01", "variable": "min", "value": "0"}),
                  ("gas_usage_de", {"week": "1", "2023": "5", "2024": "k. A.", "Summe": "9"}), ("gas_usage_de", {"week": "Summe", "2023": "5"}))
    stored = feeds.update_gas_usage(raw.where("record_no < 2"), feeds.nothing_stored(spark, feeds.GAS_USAGE), "2024-01-03")
    found = {(r.region, str(r.period)): (r.value, str(r.update)) for r in feeds.update_gas_usage(raw, stored, "2024-02-01").collect()}
    assert found == {("at", "2024-01-01"): (1.0, "2024-02-01"), ("at", "2024-01-02"): (2.0, "2024-01-03"),
                     ("de", "2023-01-07"): (5.0, "2024-02-01")}


def test_gas_savings_need_two_temperatures(spark):
    days = spark.sql("""SELECT * FROM VALUES (DATE'2023-01-01', 2D), (DATE'2023-01-01', 4D), (DATE'2023-01-02', 13D),
                        (DATE'2023-01-03', NULL), (DATE'2024-01-01', 7D) AS t(date, tl_mittel)""")
    use = spark.sql("""SELECT * FROM VALUES (DATE'2023-01-01', 3.7D), (DATE'2023-01-02', 2D), (DATE'2023-01-03', 9D),
                       (DATE'2024-01-01', 3D), (DATE'2024-01-02', 3D) AS t(date, twh)""")
    found = {str(r.month): [r.days, *(None if x is None else round(x, 9) for x in (r.used_twh, r.expected_twh, r.saved_twh))]
             for r in statistics.gas_savings(use, days).collect()}
    assert found == {"2023-01-01": [2, 5.7, 5.7, 0.0], "2024-01-01": [1, 3.0, 3.3, 0.3]}
    alike = statistics.gas_savings(use.where("date <> '2023-01-02'"), days).collect()
    assert [(r.expected_twh, r.saved_twh) for r in alike] == [(None, None)] * 2
    assert statistics.gas_savings(use.where("twh > 99"), days).collect() == []


def test_emissions_replace_all_rows_of_a_key(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_records.parquet").where("feed = 'emissions'")
    regions = spark.read.parquet(f"{folder}/regions.parquet")
    part = feeds.update_emissions(raw.where("record_no % 2 = 0"), regions, feeds.nothing_stored(spark, feeds.EMISSIONS))
    once = feeds.update_emissions(raw, regions, part)
    assert_same(feeds.update_emissions(raw, regions, once), once.toPandas())
    assert_same(feeds.run_emissions_inventory(spark, folder), once.toPandas())
    assert once.count() + feeds.run_emissions_rejects(spark, folder).count() == raw.count()


def test_news_publishes_one_message_a_run(spark, folder):
    raw = spark.read.parquet(f"{folder}/raw_records.parquet")
    stored, seen = feeds.nothing_stored(spark, feeds.NEWS), []
    for _ in range(3):
        stored = feeds.update_news(raw, stored)
        seen.append(sorted(r.slack_message_id for r in stored.select("slack_message_id").collect()))
    assert [len(x) for x in seen] == [1, 2, 3]
    bodies = [json.loads(r.body) for r in raw.where("feed = 'messages'").collect()]
    approved = {m["ts"] for m in bodies if m["user"] and any(x["name"] == content.APPROVAL and x["count"] > 0 for x in m["reactions"])
                and ((m["text"] or "").strip() or any((x.get(f) or "").strip() for x in m["attachments"] for f in content.ATTACHMENT_FIELDS))}
    assert seen[-1] == sorted(approved, key=float)[:3]


def test_share_periods_compare_however_they_are_written(spark, folder):
    readings = spark.read.parquet(f"{folder}/grid_readings.parquet")
    series = share.renewable_share_series(readings)
    spelled = F.when(F.col("category") == "15min", F.concat(F.translate("period", " ", "T"), F.lit(".000Z"))).otherwise(
        F.concat("period", F.lit("T00:00:00")))
    stored = series.where("pmod(hash(period), 3) > 0").withColumn("period", spelled)
    after = share.renewable_share(readings, stored)
    assert after.count() == series.count()
    assert after.where("period like '%T%'").count() == stored.count()
