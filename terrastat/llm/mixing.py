"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Document rates are as close to 1 as the targets allow:
they minimise the Kullback-Leibler divergence from keeping every document once, in which a document weighs
its size plus the mean size, under one word constraint per source. The solution tilts exponentially, ``rate = exp(tilt * leverage)``, up to a
cap, where a document's leverage is ``size / (size + mean size)``. Newton's method solves the
convex dual for the tilts, with sums that Spark takes over (source, size) counts. Rates then become
whole copies: within blocks of a source, from large to small documents, each rounding pays back what
the ones before it took too much or too little.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.texts import as_bytes, slices, spread

#: Weights that sources take in turn, ordered by name.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
#: Documents rounded together, and parts that a source's documents are dealt to when they get its rates.
BLOCK, PARTS = 5_000, 64
STEPS = 60


def _count_words(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in slices(batches):
        sizes = [len(raw.split()) if raw else 0 for raw in as_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array(sizes, pa.int64())],
            names=["doc_id", "source", "size"])


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the number of words of the whole text."""
    return docs.select("doc_id", "source", "text").mapInArrow(
        _count_words, "doc_id long, source string, size long")


def source_targets(counts: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``key``, ``source``, ``documents``, ``source_size`` and ``target`` per source.

    Sources share all words by weight. A share beyond ``max_copies`` times the source's size stops
    there, and the rest goes to the others by weight, until none is above. Sources are ranked by
    how soon they stop (size over weight), so the stopped ones are a prefix of that order.
    """
    totals = counts.groupBy("key", "source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    order = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    ranked = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    rest = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    level = ((whole - max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    stops = F.col("level") * F.col("weight") > max_copies * F.col("source_size")
    open_level = F.min(F.when(~stops, F.struct("rank", "level"))).over(Window.partitionBy(F.lit(0)))
    return (weighed.withColumn("level", level).withColumn("rank", F.row_number().over(ranked))
            .withColumn("open", open_level)
            .select("key", "source", "documents", "source_size",
                    F.when(F.col("rank") < F.coalesce(F.col("open.rank"), F.lit(1 << 60)),
                           F.lit(float(max_copies)) * F.col("source_size"))
                    .otherwise(F.col("open.level") * F.col("weight")).cast("double").alias("target")))


def solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES,
                tolerance: float = 1e-6) -> DataFrame:
    """``targets`` with ``mean_size`` and ``tilt``, by Newton steps inside a shrinking bracket.

    ``counts`` has the number ``n`` of documents by ``key`` and ``size``, so a step reads one row
    for all documents of one length.
    """
    words = F.col("size") * F.col("n")
    means = counts.groupBy("key").agg((F.sum(words) / F.sum("n")).alias("mean_size"))
    start = F.log(F.greatest("target", F.lit(1e-9)) / F.greatest("source_size", F.lit(1))) * 1.5
    state = (targets.join(means, "key", "left")
             .select(*targets.columns, "mean_size", start.alias("tilt"), F.lit(-1e3).alias("low"),
                     F.lit(1e5).alias("high"),
                     (F.col("source_size") > 0).alias("open")).checkpoint())
    leverage = F.col("size") / (F.col("size") + F.col("mean_size"))
    rate = F.exp(F.least(F.col("tilt") * leverage, F.lit(50.0)))
    gap = F.col("taken") - F.col("target")
    newton = F.col("tilt") - gap / F.greatest("slope", F.lit(1e-12))
    for _ in range(STEPS):
        sums = (counts.join(state.select("key", "mean_size", "tilt"), "key").groupBy("key")
                .agg(F.sum(words * F.least(rate, F.lit(float(max_copies)))).alias("taken"),
                     F.sum(F.when(rate < max_copies, words * rate * leverage).otherwise(0.0)).alias("slope")))
        state = (state.join(sums, "key", "left")
                 .withColumn("open", F.col("open") & (F.abs(gap) > tolerance * F.col("target")))
                 .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
                 .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
                 .withColumn("tilt", F.when(~F.col("open"), F.col("tilt"))
                             .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .drop("taken", "slope").checkpoint())
        if state.where("open").isEmpty():
            break
    return state.drop("low", "high", "open")


def whole_copies(sizes: list[int], rates: list[float], max_copies: int) -> list[int]:
    """Copies of documents given from large to small; each pays back what those before owe."""
    copies, owed = [], 0.0
    for size, rate in zip(sizes, rates, strict=True):
        wanted = size * rate + owed
        n = min(max_copies, max(0, round(wanted / size))) if size else 1
        owed = wanted - n * size
        copies.append(n)
    return copies


def mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
        max_copies: int = MAX_COPIES) -> DataFrame:
    """How many ``copies`` of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` and is read several times, so it should be a
    table. A null source is a source of its own, the last. Documents without words are taken once.
    Repeated rows are separate documents. Reruns give the same copies.
    """
    sizes = sizes.select("doc_id", "source", "size",
                         F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"))
    counts = sizes.groupBy("key", "source", "size").agg(F.count("*").alias("n")).checkpoint()
    targets = source_targets(counts, weights, max_copies)
    sources = solve_tilts(counts, targets, max_copies)
    tilt = F.least(F.col("tilt") * F.col("size") / (F.col("size") + F.col("mean_size")), F.lit(50.0))
    rate = F.when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies)).otherwise(
        F.least(F.exp(tilt), F.lit(float(max_copies))))
    # A source may hold much of all documents, so its row is there once for each part of them.
    parts = sources.drop("source").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rated = (sizes.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(PARTS)).cast("int"))
             .join(parts, ["key", "part"])
             .select("doc_id", "source", "size", "source_size", "target", "key", rate.alias("rate"),
                     F.floor(spread("doc_id", 7) * F.ceil(F.col("documents") / BLOCK)).alias("block")))

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        copies = whole_copies(rows["size"].tolist(), rows["rate"].tolist(), max_copies)
        return rows.assign(copies=copies)[["doc_id", "source", "size", "source_size", "target", "copies"]]

    return rated.groupBy("key", "block").applyInPandas(
        rounded,
        "doc_id long, source string, size long, source_size long, target double, copies long")
