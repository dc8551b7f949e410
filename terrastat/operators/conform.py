"""Bringing delivered tables into a target shape.

Deliveries drift: columns are renamed between exports, optional columns go
missing, and a series table holds many series side by side. These operators
resolve such differences with one ``select`` each, so they cost nothing beyond
the scan they sit on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from terrastat.functions.numbers import strip_text


class MissingColumns(ValueError):
    """A required source column is absent from the delivery."""


def conform_schema(df: DataFrame, mapping: Mapping[str, str],
                   constants: Mapping[str, object] | None = None,
                   required: Sequence[str] = (),
                   types: Mapping[str, DataType | str] | None = None) -> DataFrame:
    """Select ``mapping`` (target name to source column), add ``constants``.

    A missing optional source column becomes a typed null (string unless
    ``types`` says otherwise); a missing ``required`` one raises
    :class:`MissingColumns` before any data is read.
    """
    types = dict(types or {})
    absent = [src for tgt, src in mapping.items() if src not in df.columns]
    missing_required = [c for c in required if c in absent]
    if missing_required:
        raise MissingColumns(f"required columns missing: {missing_required}")
    cols = []
    for target, source in mapping.items():
        dtype = types.get(target, StringType())
        if source in df.columns:
            c = F.col(f"`{source}`")
            cols.append((c.cast(dtype) if target in types else c).alias(target))
        else:
            cols.append(F.lit(None).cast(dtype).alias(target))
    for target, value in (constants or {}).items():
        cols.append(F.lit(value).alias(target))
    return df.select(*cols)


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]],
                    id_target: str | None = None) -> DataFrame:
    """One column per target from the first of its aliases present in the schema.

    The id target (``id_target``) instead takes, per row, the first alias whose
    value is not null, trimmed. Targets with no alias present are left out.
    """
    cols = []
    for target, candidates in aliases.items():
        present = [c for c in candidates if c in df.columns]
        if not present:
            continue
        if target == id_target:
            cols.append(strip_text(F.coalesce(*[F.col(f"`{c}`").cast("string")
                                                for c in present])).alias(target))
        else:
            cols.append(F.col(f"`{present[0]}`").alias(target))
    return df.select(*cols)


def null_sentinel_columns(df: DataFrame, columns: Sequence[str],
                          sentinels: Sequence[object] = (-999,)) -> DataFrame:
    """Turn NaN, sentinel numbers and empty or blank text into null in ``columns``."""
    out = df
    for c in columns:
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, StringType):
            t = strip_text(col)
            out = out.withColumn(c, F.when((t != "") & ~t.isin("NaN", "nan", "NA"), col))
        else:
            bad = F.isnan(col.cast("double")) | col.isin(*sentinels)
            out = out.withColumn(c, F.when(~bad, col))
    return out


def drop_incomplete(df: DataFrame, columns: Sequence[str], how: str = "all") -> DataFrame:
    """Drop rows whose ``columns`` are all null (``how='all'``) or any null (``'any'``).

    Text ``""``, ``"nan"`` and ``"None"`` (after trimming) count as null, as
    in exported identifier columns.
    """
    def present(c: str) -> Column:
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, StringType):
            return col.isNotNull() & ~strip_text(col).isin("", "nan", "None")
        return col.isNotNull() & ~F.isnan(col.cast("double"))
    checks = [present(c) for c in columns]
    keep = checks[0]
    for c in checks[1:]:
        keep = (keep | c) if how == "all" else (keep & c)
    return df.where(keep)


def select_series(df: DataFrame, equals: Mapping[str, object] | None = None,
                  within: Mapping[str, Sequence[object]] | None = None,
                  contains: Mapping[str, object] | None = None) -> DataFrame:
    """Rows of the chosen series: column equal to a value, in a list, or an array
    column containing a value. Plain predicates, so they reach the Parquet scan."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (within or {}).items():
        cond = cond & F.col(c).isin(*vs)
    for c, v in (contains or {}).items():
        cond = cond & F.array_contains(F.col(c), v)
    return df.where(cond)


def union_series(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_incremental(df: DataFrame, candidates: Sequence[str], as_of: str, days: int = 10,
                     full: bool = False) -> DataFrame:
    """Rows changed at or after midnight of ``as_of - days``.

    The change column is the first of ``candidates`` present in the schema;
    with none present, or in full mode, every row is kept. The bound is a
    wall-clock literal, so the filter reaches the Parquet scan.
    """
    present = [c for c in candidates if c in df.columns]
    if full or not present:
        return df
    column = present[0]
    since = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    return df.where(F.col(f"`{column}`") >= F.lit(f"{since} 00:00:00").cast(df.schema[column].dataType))
