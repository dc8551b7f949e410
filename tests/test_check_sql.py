"""Every job that ships a SQL statement must return exactly what the statement returns."""

import importlib

import pytest

from terrastat.plans import check_sql


def test_storage_capacity_by_state_adds_up(spark, folder):
    from terrastat.plans import storage
    from terrastat.sources.tables import read_table
    units = read_table(spark, folder, "storage_units")
    plants = read_table(spark, folder, "storage_plants")
    report = storage.storage_capacity_by_state(units, plants).toPandas()
    cleaned = storage.clean_storage_units(units, plants).toPandas()
    assert report["units"].sum() == len(cleaned)
    assert abs(report["net_power_kw"].sum() - cleaned["net_power_kw"].fillna(0).sum()) < 1e-3 * len(report) + 1e-6 * abs(cleaned["net_power_kw"].fillna(0).sum())
    assert abs(report["usable_storage_capacity_kwh"].sum()
               - cleaned["usable_storage_capacity_kwh"].fillna(0).sum()) < 1e-3 * len(report) + 1e-6 * abs(cleaned["usable_storage_capacity_kwh"].fillna(0).sum())


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_weather_station_gaps_by_rows(spark, sub):
    """Against a walk over each station's sorted days."""
    import datetime as dt
    import os

    from terrastat.plans import weather
    from tests.conftest import data_root
    got = {r.station: r for r in weather.run_weather_station_gaps(
        spark, os.path.join(data_root(), sub)).collect()}
    days = weather.reconciled_days(spark.read.parquet(
        os.path.join(data_root(), sub, "weather_days.parquet"))).select("station", "date") \
        .distinct().toPandas()
    for station, g in days.groupby("station"):
        ds = sorted(g["date"])
        gaps = [((b - a).days - 1, a + dt.timedelta(days=1)) for a, b in zip(ds, ds[1:])]
        longest = max([x for x, _ in gaps], default=0)
        start = next((s for x, s in gaps if x == longest), None) if longest > 0 else None
        r = got[station]
        assert (r.days, r.missing_days, r.longest_gap_days, r.longest_gap_start) == (
            len(ds), sum(x for x, _ in gaps), longest, start)
