"""Feeds that land together in one table of raw records: ``record_no`` (order of arrival), ``feed`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_lines(records: DataFrame, feed: str) -> DataFrame:
    """``record_no`` and ``line`` of a feed of text lines."""
    return records.where(F.col("feed") == feed).select("record_no", F.col("body").alias("line"))


def feed_objects(records: DataFrame, feed: str, schema: str) -> DataFrame:
    """``record_no`` and the members named in ``schema`` of a feed of JSON objects; broken objects are all null."""
    return records.where(F.col("feed") == feed).select("record_no", F.from_json("body", schema).alias("_o")).select(
        "record_no", "_o.*")


def feed_members(records: DataFrame, feed: str, key: str) -> DataFrame:
    """``record_no``, the text of member ``key``, and a row with ``member`` and ``value`` (text) for each other
    member, for objects whose members aren't known beforehand."""
    members = records.where(F.col("feed") == feed).select("record_no", F.from_json("body", "map<string,string>").alias("_m"))
    return (members.select("record_no", F.col("_m")[key].alias(key), F.explode("_m").alias("member", "value"))
            .where(F.col("member") != key))
