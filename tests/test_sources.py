"""File round trips for the raw-file readers, with the encodings real deliveries use."""

import io
import json
import zipfile

from terrastat.sources import files


def test_delimited_windows_1252_semicolon(spark, tmp_path):
    p = tmp_path / "emissions.csv"
    p.write_bytes("Region;Sektor;Werte\nÖsterreich ; Gebäude;12,5\nWien;Verkehr;NA\n"
                  .encode("windows-1252"))
    rows = files.scan_delimited(spark, str(p), ["Region", "Sektor", "Werte"], sep=";",
                                encoding="windows-1252").collect()
    assert [tuple(r) for r in rows] == [("Österreich", "Gebäude", "12,5"),
                                        ("Wien", "Verkehr", "NA")]


def test_commented_csv_skips_comments_headers_and_old_years(spark, tmp_path):
    p = tmp_path / "co2.csv"
    p.write_text("# comment\n   # indented comment\n\nyear,mean,unc\n1978,335.4,0.1\n"
                 "1979,336.8,0.1\n1980, 338.7 ,0.1\n")
    rows = files.scan_commented_csv(spark, str(p), ["year", "mean", "unc"], min_year=1979) \
        .orderBy("year").collect()
    assert [(r.year, r.mean) for r in rows] == [(1979, "336.8"), (1980, "338.7")]


def test_text_table_in_latin1_prose(spark, tmp_path):
    p = tmp_path / "law.txt"
    p.write_bytes(("Readme with ümlaut and © sign\n"
                   "DE08 1 1990 0.5 1900 1899.6 296.1\n"
                   "DSS 2 1990 0.7 1700 1701.4 277.0 extra\n"
                   "DE08-2  3  1990  0.9  1800  1801.2  281.5\n"
                   "XX 4 1990 0.9 1800 1801.2 281.5\n"
                   "DSS 5 1990 0.9 1800 n/a 281.5\n").encode("latin-1"))
    cols = ["core", "sample_id", "analysis_date", "depth_m", "ice_age", "air_age", "co2_ppm"]
    rows = files.scan_text_table(spark, str(p), cols, ["DE08", "DE08-2", "DSS"]) \
        .orderBy("core").collect()
    assert [(r.core, r.air_age, r.co2_ppm) for r in rows] == [
        ("DE08", 1899.6, 296.1), ("DE08-2", 1801.2, 281.5)]


def test_zipped_station_files(spark, tmp_path):
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("Metadaten.txt", "ignore")
        z.writestr("produkt_klima_tag_1.txt",
                   "STATIONS_ID;MESS_DATUM; TNK; TXK;eor\n44;20240101;  -1.5;   3.0;eor\n"
                   "44;20240102;-999;4.0;eor\n")
    (tmp_path / "a.zip").write_bytes(good.getvalue())
    (tmp_path / "broken.zip").write_bytes(b"not an archive")
    rows = files.scan_zipped_csv(spark, str(tmp_path / "*.zip"), "produkt_klima",
                                 ["STATIONS_ID", "MESS_DATUM", "TNK", "TXK", "QN"]) \
        .orderBy("line_no").collect()
    assert [(r.MESS_DATUM, r.TNK, r.TXK, r.QN) for r in rows] == [
        ("20240101", "-1.5", "3.0", None), ("20240102", "-999", "4.0", None)]


def test_xml_records_utf16(spark, tmp_path):
    xml = ("<?xml version='1.0' encoding='UTF-16'?><AnlagenStromSpeicher>"
           "<AnlageStromSpeicher><MaStRNummer>SSE1</MaStRNummer>"
           "<NutzbareSpeicherkapazitaet>10,5</NutzbareSpeicherkapazitaet></AnlageStromSpeicher>"
           "<AnlageStromSpeicher><NutzbareSpeicherkapazitaet>3</NutzbareSpeicherkapazitaet>"
           "</AnlageStromSpeicher>"
           "<AnlageStromSpeicher><MaStRNummer>SSE2</MaStRNummer></AnlageStromSpeicher>"
           "</AnlagenStromSpeicher>")
    (tmp_path / "s.xml").write_bytes(xml.encode("utf-16"))
    rows = files.scan_xml_records(spark, str(tmp_path / "s.xml"), "AnlageStromSpeicher",
                                  ["MaStRNummer", "NutzbareSpeicherkapazitaet"],
                                  key="MaStRNummer").orderBy("ordinal").collect()
    assert [(r.MaStRNummer, r.NutzbareSpeicherkapazitaet) for r in rows] == [
        ("SSE1", "10,5"), ("SSE2", None)]


def test_json_pages_both_shapes_and_error_envelopes(spark, tmp_path):
    (tmp_path / "p1.json").write_text(json.dumps({"data": [{"id": "a", "v": 1}, {"id": "b"}]}))
    (tmp_path / "p2.json").write_text(json.dumps([{"id": "c", "v": 3}]))
    (tmp_path / "p3.json").write_text(json.dumps({"status": 7, "data": None}))
    records, errors = files.scan_json_pages(spark, str(tmp_path / "*.json"), "id string, v int",
                                            status_field="status")
    assert sorted((r.id, r.v) for r in records.collect()) == [("a", 1), ("b", None), ("c", 3)]
    assert [r.status for r in errors.collect()] == [7]


def test_geojson_features_in_file_order(spark, tmp_path):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"number": "1"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"number": "2"},
         "geometry": {"type": "Point", "coordinates": [0.5, 0.5]}},
        {"type": "Feature", "properties": {"number": "3"},
         "geometry": {"type": "Polygon", "coordinates": [[[5, 5], [6, 5], [6, 6], [5, 5]]]}}]}
    (tmp_path / "d.geojson").write_text(json.dumps(doc))
    rows = files.scan_geojson(spark, str(tmp_path / "d.geojson"), ["number"], "Polygon") \
        .orderBy("feature_row").collect()
    assert [(r.feature_row, r.number) for r in rows] == [(0, "1"), (2, "3")]
    assert rows[0].coordinates[0][1] == [1.0, 0.0]


def test_latest_snapshot_by_name(spark, tmp_path):
    for name in ["export_2024-01-01.csv", "export_2024-03-01.csv", "export_2023-12-31.csv"]:
        (tmp_path / name).write_text("a\n1\n")
    path = files.latest_snapshot_path(spark, str(tmp_path / "export_*.csv"))
    assert path.endswith("export_2024-03-01.csv")


def test_sheet_block_between_unit_markers(spark):
    cells = [("f", "Erzeugung", 7, 0, "Datum"), ("f", "Erzeugung", 7, 3, "Photo-\nvoltaik\n(7)"),
             ("f", "Erzeugung", 8, 0, "Einheit"), ("f", "Erzeugung", 8, 3, "GWh"),
             ("f", "Erzeugung", 9, 0, "2024-01-01 00:00:00"), ("f", "Erzeugung", 9, 3, "12,5"),
             ("f", "Erzeugung", 10, 0, "2024-02-01"), ("f", "Erzeugung", 10, 3, "x"),
             ("f", "Erzeugung", 11, 0, "2024-03-01"), ("f", "Erzeugung", 11, 3, "14"),
             ("f", "Erzeugung", 12, 0, "Einheit"), ("f", "Erzeugung", 12, 3, "%"),
             ("f", "Erzeugung", 13, 0, "2024-04-01"), ("f", "Erzeugung", 13, 3, "99")]
    df = spark.createDataFrame(cells, "file string, sheet string, row int, col int, text string")
    rows = files.extract_sheet_block(df, 7, "Photo- voltaik (7)", "Einheit", "GWh") \
        .orderBy("row").collect()
    assert [(str(r.date), r.value) for r in rows] == [("2024-01-01", 12.5), ("2024-03-01", 14.0)]


def test_export_keeps_column_order(spark, tmp_path):
    df = spark.createDataFrame([(1, "ä", 2.5)], "a int, b string, c double")
    files.export_records(df, str(tmp_path / "out"), "csv", ["c", "a", "b"])
    parts = [p.read_text(encoding="utf-8").splitlines()
             for p in (tmp_path / "out").glob("part-*")]
    assert all(lines[0] == "c,a,b" for lines in parts)
    assert [line for lines in parts for line in lines[1:]] == ["2.5,1,ä"]
