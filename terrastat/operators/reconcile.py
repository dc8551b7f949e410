"""Keyed reconciliation of a new delivery with a stored table.

Each function computes the *next state* of the stored table (or, for
:func:`diff_changes`, the change set) with joins, so the work is spread over
the cluster by key. Nothing is written here; the caller writes the result to a
new path (Parquet cannot be updated in place).

Keys match null-safely (``<=>``): a null key part equals a null key part,
which is what a stored table with nullable key columns needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "_t_"


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  right_prefix: str = "") -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{right_prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def _anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right`` (null-safe)."""
    r = _prefixed(right.select(*keys), _T)
    return left.join(r, _null_safe_on(left, r, keys, _T), "left_anti")


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def diff_changes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 compare: Sequence[str],
                 normalize: Callable[[Column], Column] | None = None) -> DataFrame:
    """Classify each source row as ``insert``, ``update`` or ``unchanged``.

    Returns the source columns plus ``action`` and ``changed_fields`` (the
    number of compared columns that differ, null equal to null; 0 for an
    insert). ``normalize`` is applied to both sides before comparing, e.g. to
    compare at a fixed number of decimals.
    """
    norm = normalize or (lambda c: c)
    t = _prefixed(target.select(*keys, *compare), _T).withColumn("_present", F.lit(True))
    joined = source.join(t, _null_safe_on(source, t, keys, _T), "left")
    changed = sum(
        (_differs(norm(F.col(c)), norm(F.col(f"{_T}{c}"))).cast("int") for c in compare),
        F.lit(0),
    )
    present = F.col("_present").isNotNull()
    out = joined.select(
        *[source[c] for c in source.columns],
        F.when(~present, F.lit("insert"))
        .when(changed > 0, F.lit("update"))
        .otherwise(F.lit("unchanged")).alias("action"),
        F.when(present, changed).otherwise(F.lit(0)).cast("int").alias("changed_fields"),
    )
    return out


def upsert_overwrite(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite every matched row; other stored rows stay.

    Source columns missing from the target are ignored; target columns missing
    from the source keep their stored values on matched rows (a partial patch).
    """
    missing = [c for c in target.columns if c not in source.columns]
    if not missing:
        return _anti(target, source, keys).unionByName(source.select(*target.columns))
    return _merge(target, source, keys, lambda c, t, s: s, missing)


def _merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
           pick: Callable[[str, Column, Column], Column], target_only: Sequence[str]) -> DataFrame:
    """Full outer join of stored and new rows; ``pick`` chooses each shared column."""
    t = _prefixed(target, _T).withColumn("_in_t", F.lit(True))
    s = source.withColumn("_in_s", F.lit(True))
    joined = t.join(s, _null_safe_on(s, t, keys, _T), "full_outer")
    in_s = F.col("_in_s").isNotNull()
    cols = []
    for c in target.columns:
        tc = F.col(f"{_T}{c}")
        if c in keys:
            cols.append(F.when(in_s, F.col(c)).otherwise(tc).alias(c))
        elif c in target_only:
            cols.append(tc.alias(c))
        else:
            cols.append(F.when(in_s & F.col("_in_t").isNull(), F.col(c))
                        .when(in_s, pick(c, tc, F.col(c)))
                        .otherwise(tc).alias(c))
    return joined.select(*cols)


def upsert_changed(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   compare: Sequence[str]) -> DataFrame:
    """Update stored rows only where a compared value differs; insert new keys.

    Null equals null, and a new null overwrites a stored value. Columns outside
    ``compare`` keep their stored values on matched rows.
    """
    target_only = [c for c in target.columns if c not in keys and c not in compare]
    return _merge(target, source.select(*keys, *compare), keys,
                  lambda c, t, s: s, target_only)


def upsert_rounded(target: DataFrame, source: DataFrame, keys: Sequence[str], value: str,
                   scale: int, as_of, stamp: str = "update", note: str = "note") -> DataFrame:
    """Upsert comparing and storing ``value`` at ``scale`` decimals (half-even).

    Written rows (inserted or changed) get ``stamp = as_of`` and a null
    ``note``; unchanged rows keep theirs.
    """
    src = source.withColumn(value, F.bround(F.col(value), scale))
    t = _prefixed(target, _T).withColumn("_in_t", F.lit(True))
    s = src.withColumn("_in_s", F.lit(True))
    joined = t.join(s, _null_safe_on(s, t, keys, _T), "full_outer")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    written = in_s & (~in_t | _differs(F.bround(F.col(f"{_T}{value}"), scale), F.col(value)))
    cols = []
    for c in target.columns:
        tc = F.col(f"{_T}{c}")
        if c == stamp:
            cols.append(F.when(written, F.lit(as_of).cast(target.schema[c].dataType))
                        .otherwise(tc).alias(c))
        elif c == note:
            cols.append(F.when(written, F.lit(None).cast(target.schema[c].dataType))
                        .otherwise(tc).alias(c))
        elif c in src.columns:
            cols.append(F.when(written, F.col(c)).otherwise(tc).alias(c))
        else:
            cols.append(tc.alias(c))
    return joined.select(*cols)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append only source rows whose key is not stored yet; stored rows never change.

    The source must already hold one row per key (see ``dedup_ordered``).
    """
    return target.unionByName(_anti(source, target, keys).select(*target.columns))


def stale_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored keys that the source no longer delivers."""
    return _anti(target.select(*keys), source, keys)


def mirror_snapshot(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """Make the stored table mirror a complete snapshot.

    New ids are inserted; ids whose ``version`` differs at second precision are
    replaced (even by an older version); ids absent from the snapshot are
    deleted; unchanged ids keep their stored row. An empty snapshot deletes all
    ids: whether a delivery failed shows in its raw rows, which callers check.
    """
    t = _prefixed(target, _T).withColumn("_in_t", F.lit(True))
    joined = source.join(t, source[key] == t[f"{_T}{key}"], "left_outer")
    same = F.col("_in_t").isNotNull() & F.date_trunc("second", F.col(version)).eqNullSafe(
        F.date_trunc("second", F.col(f"{_T}{version}")))
    return joined.select(*[F.when(same, F.col(f"{_T}{c}")).otherwise(F.col(c)).alias(c)
                           for c in target.columns])


def mirror_changes(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """The change set of :func:`mirror_snapshot`: ``key`` and ``action``.

    Actions are ``insert``, ``update``, ``unchanged`` and ``delete``.
    """
    t = target.select(F.col(key).alias("_tk"), F.col(version).alias("_tv"))
    s = source.select(F.col(key).alias("_sk"), F.col(version).alias("_sv"))
    j = s.join(t, F.col("_sk") == F.col("_tk"), "full_outer")
    action = (F.when(F.col("_tk").isNull(), F.lit("insert"))
              .when(F.col("_sk").isNull(), F.lit("delete"))
              .when(F.date_trunc("second", F.col("_sv")).eqNullSafe(F.date_trunc("second", F.col("_tv"))),
                    F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return j.select(F.coalesce(F.col("_sk"), F.col("_tk")).alias(key), action.alias("action"))


def replace_matching(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every stored row whose key occurs in the source, then add all source rows.

    Source duplicates are kept, as the delivery is taken as the new truth for
    its keys.
    """
    return _anti(target, source, keys).unionByName(source.select(*target.columns))
