"""Statistics series: small hand-built inputs with the edge cases of each job."""

import datetime as dt

from terrastat.plans import statistics as st


def d(s):
    return dt.date.fromisoformat(s)


def test_gas_imports_null_safe_keys_and_labels(spark):
    wide = spark.createDataFrame(
        [("01.02.2024", "10,5", "3", None), ("2.2.2024", "11", "", "7")],
        "Datum string, Norwegen string, `LNG Terminal` string, Niederlande string")
    countries = spark.createDataFrame([("NO", "Norwegen"), ("NL", "Niederlande"), ("XX", None)],
                                      "id string, name_de string")
    stored = spark.createDataFrame(
        [("DE", "NO", None, d("2024-02-01"), 10.5), ("DE", None, "LNG Terminal",
                                                     d("2024-02-01"), 2.0)],
        "Country string, import_country string, import_source string, date date, value double")
    nxt, changes = st.gas_imports(wide, countries, stored)
    acts = {(r.import_country, r.import_source, str(r.date)): r.action for r in changes.collect()}
    assert acts == {("NO", None, "2024-02-01"): "unchanged",
                    (None, "LNG Terminal", "2024-02-01"): "update",
                    ("NO", None, "2024-02-02"): "insert",
                    ("NL", None, "2024-02-02"): "insert"}
    assert nxt.count() == 4
    lng = nxt.where("import_source = 'LNG Terminal'").collect()
    assert [r.value for r in lng] == [3.0]


def test_gas_usage_weeks_and_rounded_upsert(spark):
    dated = spark.createDataFrame([("2024-01-01", "value", "1.2344"), ("2024-01-01", "other", "9"),
                                   ("2024-01-02", "value", "1.2346")],
                                  "date string, variable string, value string")
    matrix = spark.createDataFrame([("1", "5", ""), ("53", "6", "x"), ("Summe", "9", "9")],
                                   "Woche string, `2025` string, `2024` string")
    stored = spark.createDataFrame(
        [("at", d("2024-01-01"), "AGGM", "gas|usage", "TWh", 1.234, d("2024-01-05"), "keep"),
         ("at", d("2024-01-02"), "AGGM", "gas|usage", "TWh", 1.234, d("2024-01-05"), "keep")],
        "region string, period date, source string, category string, unit string, value double, "
        "`update` date, note string")
    out = {(r.region, str(r.period)): r for r in st.gas_usage(dated, matrix, stored,
                                                              "2025-03-01").collect()}
    assert out[("at", "2024-01-01")].value == 1.234 and out[("at", "2024-01-01")].note == "keep"
    assert out[("at", "2024-01-02")].value == 1.235 and out[("at", "2024-01-02")].note is None
    assert str(out[("at", "2024-01-02")].update) == "2025-03-01"
    assert out[("de", "2025-01-07")].value == 5.0 and out[("de", "2025-01-07")].unit == "GWh"
    assert out[("de", "2026-01-06")].value == 6.0
    assert len(out) == 4


def test_co2_splice_and_half_even_years(spark):
    ice = spark.createDataFrame([(1976.5, 330.0), (1978.4, 331.0), (1978.5, 333.0),
                                 (1979.2, 400.0)], "air_age double, co2_ppm double")
    modern = spark.createDataFrame([(1978, "1.0"), (1979, "336.85"), (1980, "338.7")],
                                   "year int, mean string")
    rows = {r.year: (r.mean, r.source) for r in st.co2_concentration(ice, modern).collect()}
    assert rows[1978] == (332.0, st.ICE_SOURCE)
    assert rows[1979] == (336.85, st.MODERN_SOURCE)
    assert set(rows) == {1976, 1978, 1979, 1980}
    ext = st.series_extent(st.co2_concentration(ice, modern).withColumn("k", st.F.lit(1)),
                           ["k"], "year", "mean").first()
    assert (ext.rows, ext.first, ext.last, ext.latest) == (4, 1976, 1980, 338.7)


def test_emissions_rejects_in_rule_order(spark):
    cols = ["Region", "Schadstoff", "Einheit", "Sektor", "Einteilung", "Quelle", "Datenstand",
            "Jahr", "Werte"]
    rows = [("Wien", "THG", "t", "Verkehr", "KSG", st.SOURCE_STATES, "01.03.2025", "2020", "12,5"),
            ("Österreich", "THG", "t", "Gesamt", "Gesamt", st.SOURCE_AUSTRIA, "1.3.2025", "2021",
             "100"),
            ("Wien", "THG", "t", "Energie & Industrie", "KSG", "other", "1.3.2025", "2020", "NA"),
            ("Wien", "THG", "t", "Energie & Industrie", "KSG", st.SOURCE_STATES, "1.3.2025",
             "2020", "NA"),
            ("Mars", "THG", "t", "Foo", "KSG", st.SOURCE_STATES, "1.3.2025", "2020", "1"),
            ("Wien", "THG", "t", "Foo", "Bar", st.SOURCE_STATES, "1.3.2025", "2020", "1"),
            ("Wien", "THG", "t", "Verkehr", "Bar", st.SOURCE_STATES, "1.3.2025", "2020", "1")]
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    regions = spark.createDataFrame([("Wien", "r-wien"), ("Österreich", "r-at")],
                                    "name string, id string")
    stored = spark.createDataFrame(
        [("THG", st.SOURCE_STATES, 2020, None, 1, "AT", "r-wien", "ksg_transport", "KSG"),
         ("THG", st.SOURCE_STATES, 2019, None, 2, "AT", "r-wien", "ksg_transport", "KSG")],
        "gas string, source string, year int, `update` timestamp, value long, country string, "
        "region string, category string, type string")
    nxt, rejects, audit = st.emissions_inventory(raw, regions, stored)
    reasons = sorted(r.reject_reason for r in rejects.collect())
    assert reasons == ["skipped sector", "unknown region", "unknown sector", "unknown source",
                       "unknown type"]
    got = {(r.year, r.region, r.source): r.value for r in nxt.collect()}
    assert got == {(2020, "r-wien", st.SOURCE_STATES): 12, (2019, "r-wien", st.SOURCE_STATES): 2,
                   (2021, "r-at", st.SOURCE_AUSTRIA): 100}
    assert {(r.kind, r.label): r.rows for r in audit.collect()}[("accepted", "Wien")] == 1


def test_transport_renewables_upsert(spark):
    raw = spark.createDataFrame([("AT", "2022", "36.4", "REN_TRA"), ("AT", "2022", "1", "REN"),
                                 ("DE", "2022", ":", "REN_TRA"), ("DE", "2021", "9.1", "REN_TRA")],
                                "geo string, TIME_PERIOD string, OBS_VALUE string, nrg_bal string")
    stored = spark.createDataFrame(
        [("AT", "2022", "share_renewable", "Percentage", "Eurostat", None, 30.0)],
        "region string, period string, category string, unit string, source string, "
        "note string, value double")
    out = {(r.region, r.period): r.value for r in st.transport_renewables(raw, stored).collect()}
    assert out == {("AT", "2022"): 36.4, ("DE", "2021"): 9.1}


def test_pv_hydro_trailing_year_with_history(spark):
    cells = [("f", "Erzeugung", 7, 2, "Photo-\nvoltaik\n(7)"), ("f", "Erzeugung", 8, 0, "Einheit"),
             ("f", "Erzeugung", 8, 2, "GWh")]
    for i, month in enumerate(range(1, 13)):
        cells.append(("f", "Erzeugung", 9 + i, 0, f"2024-{month:02d}-01"))
        cells.append(("f", "Erzeugung", 9 + i, 2, str(1000 * month)))
    cdf = spark.createDataFrame(cells, "file string, sheet string, row int, col int, text string")
    stored = spark.createDataFrame([(d("2024-02-01"), "pv", 5.0, None, "TWh")],
                                   "date date, type string, value double, trailing_year double, "
                                   "unit string")
    out = {str(r.date): (r.value, r.trailing_year)
           for r in st.pv_hydro_production(cdf, stored).collect()}
    assert out["2024-02-01"] == (5.0, None)
    assert out["2024-12-01"] == (11.0, None)
    assert out["2025-01-01"] == (12.0, 5.0 + sum(range(2, 13)))
    assert len(out) == 12
