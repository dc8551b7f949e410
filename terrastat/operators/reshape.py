"""Reshaping: wide to long, parallel arrays to rows, calendars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_wide(df: DataFrame, id_cols: Sequence[str], name: str = "variable",
                 value: str = "value", columns: Sequence[str] | None = None) -> DataFrame:
    """Every non-id column becomes a ``(name, value)`` row; null values are dropped."""
    columns = list(columns or [c for c in df.columns if c not in id_cols])
    long = df.unpivot(list(id_cols), columns, name, value)
    return long.where(F.col(value).isNotNull())


def week_of_year_date(year, week) -> Column:
    """Date of a week counted from 1 January: ``1 Jan + 7 * week - 1`` days.

    Week 53 can fall in the next year; weeks are not ISO weeks.
    """
    y = F.col(year) if isinstance(year, str) else year
    w = F.col(week) if isinstance(week, str) else week
    return F.date_add(F.make_date(y, F.lit(1), F.lit(1)), w * 7 - 1)


def explode_aligned(df: DataFrame, time_col: str, value_cols: Sequence[str],
                    keep: Sequence[str] = (), mode: str = "pad",
                    pos: str = "pos") -> DataFrame:
    """Parallel arrays to one row per element of ``time_col``.

    ``pad`` gives null where a value array is shorter; ``shortest`` stops at the
    shortest array.
    """
    out = df.select(*keep, *value_cols, F.posexplode(time_col).alias(pos, time_col))
    if mode == "shortest":
        for v in value_cols:
            out = out.where(F.col(pos) < F.size(F.col(v)))
    return out.select(*keep, pos, time_col,
                      *[F.get(F.col(v), F.col(pos)).alias(v) for v in value_cols])


def month_ends(start: str, as_of: str) -> Column:
    """Array of month-end dates from ``start``'s month through the last month ending before ``as_of``."""
    first = F.trunc(F.lit(start).cast("date"), "month")
    # The month of as_of never ends before as_of, so the calendar stops a month earlier.
    last = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    return F.transform(F.coalesce(months, F.array().cast("array<date>")), lambda d: F.last_day(d))


def with_month_spine(keys: DataFrame, start: str, as_of: str, date: str = "date") -> DataFrame:
    """Every key row crossed with every month end in the calendar (explode, no join)."""
    return keys.withColumn(date, F.explode(month_ends(start, as_of)))


def day_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str,
              date: str = "date") -> DataFrame:
    """One row per key and day from ``first`` to ``last`` inclusive."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(first), F.col(last))).alias(date))
