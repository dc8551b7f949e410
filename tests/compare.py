"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import duckdb
import pandas as pd

TABLES = ["regions", "solar_potential", "transit_stops", "city_districts", "solar_units",
          "storage_units", "storage_plants", "wind_turbines", "stations", "weather_days",
          "grid_readings", "traffic_infos", "orders", "customer", "nation", "part", "supplier",
          "lineitem", "events", "documents", "conversations", "raw_records", "balance_cells",
          "street_graph", "addresses"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9):
    columns = spark_df.columns
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got = rows(spark_df.toPandas(), columns)
    exp = rows(expected, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        bad.append((g, e))
                        break
                elif abs(float(a) - float(b)) > tol * max(1.0, abs(float(b))):
                    bad.append((g, e))
                    break
            elif a != b:
                bad.append((g, e))
                break
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
