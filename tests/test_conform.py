"""Shaping delivered tables: schema conformance, aliases, sentinels, series, periods."""

import pytest

from terrastat.operators import conform as cf
from terrastat.sinks.versioned import read_latest, replace_table


def test_conform_schema_fills_optional_and_rejects_required(spark):
    df = spark.createDataFrame([("a", "1.5")], "station string, tmk string")
    out = cf.conform_schema(df, {"station": "station", "tl_mittel": "tmk", "sh": "shk_tag"},
                            constants={"country": "DE"}, types={"tl_mittel": "double"})
    row = out.first()
    assert (row.station, row.tl_mittel, row.sh, row.country) == ("a", 1.5, None, "DE")
    with pytest.raises(cf.MissingColumns):
        cf.conform_schema(df, {"x": "missing"}, required=["missing"])


def test_resolve_aliases_schema_first_and_id_per_row(spark):
    df = spark.createDataFrame([(None, " SEE1 ", "n1", "m1"), ("SEE2", "x", "n2", None)],
                               "EinheitMastrNummer string, mastr_id string, "
                               "NameStromerzeugungseinheit string, name_unit string")
    out = cf.resolve_aliases(df, {"id": ["EinheitMastrNummer", "mastr_id"],
                                  "name": ["NameStromerzeugungseinheit", "name_unit"],
                                  "region": ["Gemeindeschluessel"]}, id_target="id")
    assert out.columns == ["id", "name"]
    assert [tuple(r) for r in out.collect()] == [("SEE1", "n1"), ("SEE2", "n2")]


def test_sentinels_and_incomplete_rows(spark):
    df = spark.createDataFrame([("s", -999.0, float("nan")), ("s", 1.0, None), (" nan ", None, None)],
                               "id string, a double, b double")
    cleaned = cf.null_sentinel_columns(df, ["id", "a", "b"])
    rows = [tuple(r) for r in cleaned.collect()]
    assert rows[0] == ("s", None, None) and rows[2] == (None, None, None)
    assert cf.drop_incomplete(cleaned, ["a", "b"]).count() == 1
    assert cf.drop_incomplete(df, ["id"]).count() == 2


def test_select_series_and_union(spark):
    df = spark.createDataFrame([("AT", "REN_TRA", ["pv"]), ("DE", "REN", ["wind"])],
                               "geo string, nrg_bal string, Type array<string>")
    assert cf.select_series(df, equals={"nrg_bal": "REN_TRA"}).count() == 1
    assert cf.select_series(df, within={"geo": ["DE"]}, contains={"Type": "wind"}).count() == 1
    u = cf.union_series(df.select("geo"), df.select("geo", "nrg_bal"))
    assert u.count() == 4 and u.columns == ["geo", "nrg_bal"]


def test_replace_table_keeps_earlier_snapshots(spark, tmp_path):
    table = str(tmp_path / "co2")
    assert replace_table(spark, spark.createDataFrame([(1,)], "year int"), table) == 0
    assert replace_table(spark, spark.createDataFrame([(2,), (3,)], "year int"), table) == 1
    assert sorted(r.year for r in read_latest(spark, table, "year int").collect()) == [2, 3]
    snapshots = [p.name for p in tmp_path.joinpath("co2").iterdir()]
    assert len(snapshots) == 2 and all(n.startswith("v=") for n in snapshots)


def test_scan_incremental_first_candidate_and_full_mode(spark):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2024, 12, 20, 23, 59)),
                                (2, dt.datetime(2024, 12, 21, 0, 0)),
                                (3, dt.datetime(2025, 1, 5))],
                               "k int, date_last_update timestamp_ntz")
    got = cf.scan_incremental(df, ["DatumLetzteAktualisierung", "date_last_update"],
                              "2024-12-31", 10)
    assert sorted(r.k for r in got.collect()) == [2, 3]
    assert cf.scan_incremental(df, ["x"], "2024-12-31").count() == 3
    assert cf.scan_incremental(df, ["date_last_update"], "2024-12-31", full=True).count() == 3
