"""One row per key, chosen by an explicit order.

"First" and "last" always follow a stated order, never the physical order of
rows. The choice is an aggregation (``min_by`` over a struct of sort keys), so
Spark pre-aggregates before the shuffle and a hot key never lands in one task
whole, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(c, nulls_last: bool = True) -> list[Column]:
    """Ascending sort key parts; nulls last unless told otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc(c, nulls_last: bool = True) -> list[Column]:
    """Descending sort key parts for numbers, dates, timestamps and booleans."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), _negate(c)]


def _negate(c: Column) -> Column:
    return -c


def desc_time(c, nulls_last: bool = True) -> list[Column]:
    """Descending sort key parts for a date or timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), -F.unix_micros(c.cast("timestamp"))]


def dedup_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  keep: str = "first", columns: Sequence[str] | None = None,
                  tie_break: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the first (or last) by ``order``.

    ``order`` is a list of sort-key columns compared left to right, as built by
    :func:`asc` and :func:`desc`. ``columns`` defaults to all columns. With
    ``tie_break`` the kept columns themselves break remaining ties, so rows
    that tie on ``order`` but differ elsewhere still give one fixed answer.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    row = F.struct(*[F.col(c) for c in payload])
    parts = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    if tie_break:
        parts.append(row.alias("_row"))
    sort_key = F.struct(*parts)
    pick = F.min_by(row, sort_key) if keep == "first" else F.max_by(row, sort_key)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])
