"""The turbine import from files on disk."""

import pytest

from terrastat.plans import wind
from terrastat.session import scratch_path
from terrastat.sinks.versioned import read_latest

HEADER = "bundesland,einheit_mastr_nummer,x_25832,y_25832,nettonennleistung,einheit_betriebsstatus,datum_inbetriebnahme"
GOOD = 'Nordland,{},500000,"5900000,5",3000,In Betrieb,01.02.2020'


def tables(spark, store):
    return [sorted(r[0] for r in read_latest(spark, f"{store}/{name}", schema).collect())
            for name, schema in (("turbines", "id string"), ("quarantine", "reject_reason string"))]


def test_newest_export_replaces_the_table(spark, tmp_path):
    store = scratch_path(spark, "wind")
    (tmp_path / "export_2024_01.csv").write_text("\n".join([HEADER, GOOD.format("SEE901")]))
    wind.import_newest_export(spark, f"{tmp_path}/*.csv", store)
    assert tables(spark, store) == [["SEE901"], []]
    rows = [GOOD.format("SEE902"), GOOD.format(" SEE903"), GOOD.format("ABC1"), "Seeland,SEE904,,5900000,3000,Geplant,",
            "Seeland,SEE905,500000,99000000,3000,Geplant,", "Seeland,SEE906,500000,5900000,-1,Geplant,"]
    (tmp_path / "export_2024_02.csv").write_text("\n".join([HEADER, *rows]))
    log = {(r.outcome, r.label): r.rows for r in wind.import_newest_export(spark, f"{tmp_path}/*.csv", store).collect()}
    assert log == {("accepted", "Nordland"): 2, ("rejected", wind.REJECT_ID): 1, ("rejected", wind.REJECT_MISSING_XY): 1,
                   ("rejected", wind.REJECT_TRANSFORM): 1, ("rejected", wind.REJECT_POWER): 1}
    expected = [["SEE902", "SEE903"], sorted([wind.REJECT_ID, wind.REJECT_MISSING_XY, wind.REJECT_TRANSFORM, wind.REJECT_POWER])]
    assert tables(spark, store) == expected
    # A broken export and one without the columns needed leave the tables as they are.
    for number, text in ((3, f"{HEADER}\nx,y,,,,,"), (4, "a,b\n1,2")):
        (tmp_path / f"export_2024_0{number}.csv").write_text(text)
        with pytest.raises(ValueError):
            wind.import_newest_export(spark, f"{tmp_path}/*.csv", store)
        assert tables(spark, store) == expected
