"""Registry syncs run by run: rebuild, incremental and full modes, on made-up units."""

import datetime as dt

from terrastat.plans import solar, storage_import
from terrastat.session import scratch_path

HEADER = "EinheitMastrNummer,SpeMastrNummer,technologie,Batterietechnologie,Nettonennleistung,DatumLetzteAktualisierung,Bundesland"


def shard(*plants):
    records = "".join(f"<AnlageStromSpeicher><MaStRNummer>{n}</MaStRNummer><NutzbareSpeicherkapazitaet>{kwh}"
                      "</NutzbareSpeicherkapazitaet></AnlageStromSpeicher>" for n, kwh in plants)
    return f"<?xml version='1.0' encoding='UTF-16'?><AnlagenStromSpeicher>{records}</AnlagenStromSpeicher>".encode("utf-16")


def test_storage_files_in_every_mode(spark, tmp_path):
    store, exports, shards = scratch_path(spark, "units"), str(tmp_path / "units.csv"), str(tmp_path / "*.xml")
    (tmp_path / "plants_1.xml").write_bytes(shard(("P1", "5"), ("P2", "6,5"), ("P1", "7")))
    (tmp_path / "plants_2.xml").write_bytes(shard(("P2", "8")))  # the last shard counts

    def run(mode, *units):
        (tmp_path / "units.csv").write_text("\n".join([HEADER, *units]))
        log = storage_import.import_storage_delivery(spark, exports, shards, store, mode, "2024-06-20")
        table = {r.id: (r.usable_storage_capacity_kwh, r.federal_state) for r in storage_import.stored_units(spark, store).collect()}
        assert {r.stage: r.rows for r in log.collect()}["stored"] == len(table)
        return table

    a, b = "S1,P1,Batterie,Lithium,5,2024-01-01 10:00:00.5,A", " S2 ,P2,Batterie,Lithium,\"4,5\",2024-01-01 10:00:00,A"
    assert run("rebuild", a, b, "S3,P9,Batterie,Lithium,5,2024-01-01 10:00:00,A", ",P1,Batterie,Lithium,5,,A") == {
        "S1": (7.0, "A"), "S2": (8.0, "A")}  # S3 lacks a capacity
    later = "S1,P1,Batterie,Lithium,5,2024-06-10 00:00:00,B"
    assert run("incremental", later, b.replace(",A", ",B"), "S4,,Pumpspeicher,,9,2024-06-15 00:00:00,B") == {
        "S1": (7.0, "B"), "S2": (8.0, "A"), "S4": (None, "B")}
    assert run("full") == {"S1": (7.0, "B"), "S2": (8.0, "A"), "S4": (None, "B")}  # an empty delivery
    # The same second leaves S1 as stored; S4 is gone, S5 new.
    full = run("full", later.replace("00:00:00", "00:00:00.9").replace(",B", ",C"), b.replace("10:00:00", "10:00:01").replace(",A", ",C"),
               "S5,,Pumpspeicher,,9,,C")
    assert full == {"S1": (7.0, "B"), "S2": (8.0, "C"), "S5": (None, "C")}


def test_solar_modes(spark, folder):
    units = spark.read.parquet(f"{folder}/solar_units.parquet").limit(1).drop(
        "einheit_mastr_nummer", "datum_letzte_aktualisierung", "bundesland")

    def delivery(*rows):
        made = spark.createDataFrame([(i, dt.datetime.fromisoformat(t), s) for i, t, s in rows],
                                     "einheit_mastr_nummer string, datum_letzte_aktualisierung timestamp_ntz, bundesland string")
        return made.join(units.withColumn("one", solar.F.lit(1)), solar.F.lit(1) == solar.F.col("one")).drop("one")

    def states(result):
        return [{r.id: r.federal_state for r in table.collect()} for table in result]

    first = delivery((" a ", "2024-01-01", "A"), ("b", "2024-01-01", "A"), (" ", "2024-01-01", "A"))
    stored, written = solar.sync_solar_registry(None, first, "rebuild")
    assert states((stored, written)) == [{"a": "A", "b": "A"}] * 2
    second = delivery(("a", "2024-06-09T23:59:59", "B"), ("c", "2024-06-10", "B"))
    assert states(solar.sync_solar_registry(stored, second, "incremental", "2024-06-20")) == [
        {"a": "A", "b": "A", "c": "B"}, {"c": "B"}]
    assert states(solar.sync_solar_registry(stored, second, "full")) == [{"a": "B", "b": "A", "c": "B"}, {"a": "B", "c": "B"}]
    assert states(solar.sync_solar_registry(stored, second, "rebuild")) == [{"a": "B", "c": "B"}] * 2
