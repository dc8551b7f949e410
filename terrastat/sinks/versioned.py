"""A small table kept as numbered Parquet snapshots, one per streaming micro-batch.

Parquet files cannot be updated in place, and a micro-batch may run twice
after a failure. Batch ``n`` therefore reads the newest complete snapshot
numbered below ``n`` and writes snapshot ``n`` in full, each attempt into a
folder of its own, so nothing is ever deleted or overwritten; a snapshot
counts once its ``_SUCCESS`` marker exists. Replaying a batch reproduces the
same snapshot, so the sink is idempotent. This suits tables that are small
next to their inputs, such as daily totals or incident lists; large tables
are appended by partition instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """``(number, attempt)`` of the snapshots whose write finished (``_SUCCESS`` exists)."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                number, _, attempt = name[len(_PREFIX):].partition(".")
                out.append((int(number), attempt))
    return sorted(out)


def version_path(table: str, version: int, attempt: str = "") -> str:
    suffix = f".{attempt}" if attempt else ""
    return f"{table.rstrip('/')}/{_PREFIX}{version:012d}{suffix}"


def read_before(spark: SparkSession, table: str, version: int | None, schema) -> DataFrame:
    """The newest complete snapshot numbered below ``version`` (all, if None); empty if none."""
    versions = [v for v in complete_versions(spark, table) if version is None or v[0] < version]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, *versions[-1]))


def read_latest(spark: SparkSession, table: str, schema) -> DataFrame:
    return read_before(spark, table, None, schema)


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write snapshot ``version`` into a new attempt folder."""
    df.write.mode("errorifexists").parquet(version_path(table, version, os.urandom(6).hex()))


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Rebuild mode: store ``df`` as the table's next complete snapshot; returns its number.

    Readers of :func:`read_latest` switch to it once it is complete; earlier
    snapshots stay where they are, so a reader in flight is never cut off.
    """
    versions = complete_versions(spark, table)
    number = versions[-1][0] + 1 if versions else 0
    write_version(df, table, number)
    return number
