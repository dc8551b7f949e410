"""Near-duplicate texts by SimHash: fingerprints that differ in few bits, found with the generalised
pigeonhole principle.

A fingerprint has 64 bits, and a bit is set if it is set in over half of the hashes of a text's shingles.
Bits that go together are put into one partition, so that some partitions are crowded and others sparse.
If the thresholds of the partitions, each at least -1, add up to the distance minus the number of
partitions plus one, two fingerprints within the distance are within the threshold in at least one
partition. Each fingerprint therefore asks for its partners with thresholds of its own: dynamic programming
picks those with the fewest expected candidates, and a crowded partition is left out (-1).

A value that many fingerprints share is not compared pair by pair. Its fingerprints meet at the
fingerprints one bit away from them: two that differ in at most two bits have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.near_duplicates import classes
from terrastat.llm.texts import as_bytes, slices
from terrastat.session import scratch_path

BITS = 64
DISTANCE = 2
WORDS = 3
SEED = 42
#: Fingerprints with one value in a partition up to which all pairs are compared; beyond it, meeting at the
#: 65 fingerprints within one bit is cheaper.
CROWD = 64

_SET = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a text in UTF-8, 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - WORDS + 1)
    shingles = map(b" ".join, zip(*(words[at:] for at in range(WORDS)))) if runs > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, runs)
    found = np.zeros(8 * 256, np.int64)
    for start in range(0, runs, 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        found += np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    often = (found.reshape(8, 256) @ _SET).ravel() * 2 > runs
    return int(np.packbits(often, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([fingerprint(raw) for raw in as_bytes(batch.column("text"))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def _bits(batch: pa.RecordBatch) -> np.ndarray:
    """A row of 64 zeros and ones for each fingerprint."""
    found = batch.column("fingerprint").to_numpy(zero_copy_only=False)
    return np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _count(batches: Iterator[pa.RecordBatch], measure, size: int) -> Iterator[pa.RecordBatch]:
    """``at`` and ``n``: the sum over all batches of an array of counts."""
    total = np.zeros(size, np.int64)
    for batch in batches:
        if batch.num_rows:
            total += measure(_bits(batch))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["at", "n"])


def _total(texts: DataFrame, measure, size: int) -> np.ndarray:
    counts = texts.select("fingerprint").mapInArrow(partial(_count, measure=measure, size=size), "at long, n long")
    total = np.zeros(size, np.int64)
    for at, n in counts.groupBy("at").agg(F.sum("n")).collect():  # ``size`` rows, at most 12,288
        total[at] = n
    return total


def _set_together(bits: np.ndarray) -> np.ndarray:
    numbers = bits.astype(np.float64)
    return (numbers.T @ numbers).astype(np.int64).ravel()


def correlated_groups(together: np.ndarray, entries: int, partitions: int) -> list[np.ndarray]:
    """Bits by partition. ``together`` counts how often two bits are both set.

    A partition starts with the free bit that correlates most with another one and then takes the free
    bit that correlates most with those it has.
    """
    share = together / max(entries, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    alike = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, groups = set(range(BITS)), []
    for left in range(partitions, 0, -1):
        rest = sorted(free)
        group = [rest[int(alike[np.ix_(rest, rest)].max(1).argmax())]]
        free.remove(group[0])
        for _ in range(-(-len(rest) // left) - 1):
            rest = sorted(free)
            group.append(rest[int(alike[np.ix_(rest, group)].mean(1).argmax())])
            free.remove(group[-1])
        groups.append(np.array(sorted(group)))
    return groups


@dataclass(frozen=True)
class Partitions:
    """Groups of bits and what is known about how their values spread."""

    groups: list[np.ndarray]
    entries: int = 0
    #: By half of a partition: the share of all fingerprints at distance 0, 1 and 2 of each value.
    near: list[np.ndarray] = field(default_factory=list)

    def halves(self) -> list[np.ndarray]:
        return [half for group in self.groups for half in np.array_split(group, 2)]

    def values(self, bits: np.ndarray, groups: list[np.ndarray]) -> list[np.ndarray]:
        return [bits[:, group].astype(np.int64) @ (1 << np.arange(len(group))) for group in groups]

    @property
    def width(self) -> int:
        return 1 << max(map(len, self.halves()))

    def half_counts(self, bits: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(value, minlength=self.width)
                               for value in self.values(bits, self.halves())])

    def with_counts(self, counts: np.ndarray, entries: int) -> Partitions:
        near = []
        for held, half in zip(counts.reshape(-1, self.width) / max(entries, 1), self.halves(), strict=True):
            at = np.arange(self.width)
            near.append(np.stack([sum((held[at ^ mask] for mask in masks(len(half), away)), np.zeros(self.width))
                                  for away in range(DISTANCE + 1)]))
        return Partitions(self.groups, entries, near)

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """By fingerprint and partition: the threshold, so that the fewest candidates are expected."""
        halves = self.values(bits, self.halves())
        units = DISTANCE + 2  # a threshold of t takes t + 1 of the DISTANCE + 1 units to deal out
        best = np.full((units, len(bits)), np.inf)
        best[0] = 0
        taken = []
        for number, group in enumerate(self.groups):
            one, two = (self.near[2 * number + half][:, halves[2 * number + half]] for half in (0, 1))
            cost, within = [np.zeros(len(bits))], np.zeros(len(bits))
            for away in range(DISTANCE + 1):
                within = within + sum(one[k] * two[away - k] for k in range(away + 1))
                probes = sum(len(masks(len(group), k)) for k in range(away + 1))
                cost.append(self.entries * within + probes)
            options = np.stack([[best[u - t] + cost[t] if t <= u else np.full(len(bits), np.inf)
                                 for t in range(units)] for u in range(units)])
            taken.append(options.argmin(1))
            best = options.min(1)
        out = np.empty((len(bits), len(self.groups)), np.int64)
        left = np.full(len(bits), DISTANCE + 1)
        for number in range(len(self.groups) - 1, -1, -1):
            units_here = taken[number][left, np.arange(len(bits))]
            out[:, number] = units_here - 1
            left = left - units_here
        return out


def masks(width: int, away: int) -> list[int]:
    """The numbers of ``width`` bits of which ``away`` are set."""
    return [sum(1 << bit for bit in bits) for bits in combinations(range(width), away)]


def _places(batches: Iterator[pa.RecordBatch], partitions: Partitions) -> Iterator[pa.RecordBatch]:
    """``cell``, ``fingerprint`` and ``asks``: where each fingerprint can be found, and where it looks for others."""
    for whole in batches:
        for start in range(0, whole.num_rows, 4096):
            batch = whole.slice(start, 4096)
            found = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            bits = _bits(batch)
            limits = partitions.thresholds(bits)
            cells, owners, asks = [], [], []
            for number, value in enumerate(partitions.values(bits, partitions.groups)):
                cell = value + (number << 32)
                cells.append(cell)
                owners.append(found)
                asks.append(np.zeros(len(found), bool))
                for away in range(DISTANCE + 1):
                    asking = limits[:, number] >= away
                    for mask in masks(len(partitions.groups[number]), away) if asking.any() else []:
                        cells.append(cell[asking] ^ mask)
                        owners.append(found[asking])
                        asks.append(np.ones(int(asking.sum()), bool))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (cells, owners, asks)],
                                             names=["cell", "fingerprint", "asks"])


def find_links(texts: DataFrame, partitions: int = 3, crowd: int = CROWD) -> DataFrame:
    """``text_id`` and ``root``: links that connect all distinct fingerprints within ``DISTANCE`` bits.

    ``texts`` has each ``fingerprint`` once and is read several times, so it should be a table.
    """
    spark = texts.sparkSession
    entries = texts.count()
    groups = correlated_groups(_total(texts, _set_together, BITS * BITS).reshape(BITS, BITS), entries, partitions)
    plan = Partitions(groups)
    plan = plan.with_counts(_total(texts, plan.half_counts, plan.width * 2 * partitions), entries)
    path = scratch_path(spark, "simhash-places")
    texts.select("fingerprint").mapInArrow(
        partial(_places, partitions=plan), "cell long, fingerprint long, asks boolean").write.parquet(path)
    places = spark.read.parquet(path)
    crowded = (places.where("not asks").groupBy("cell").count().where(F.col("count") > crowd)
               .select("cell", F.lit(True).alias("crowded")))
    marked = places.join(crowded, "cell", "left")
    sparse = marked.where("crowded is null")
    asking = sparse.where("asks").select("cell", F.col("fingerprint").alias("text_id"))
    held = sparse.where("not asks").select("cell", F.col("fingerprint").alias("root"))
    near = F.bit_count(F.col("text_id").bitwiseXOR(F.col("root"))) <= DISTANCE
    # Both of a pair find each other, so one direction is enough.
    compared = asking.join(held, "cell").where((F.col("text_id") > F.col("root")) & near).select("text_id", "root")
    around = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < BITS - 1 else -(1 << bit)) for bit in range(BITS)))
    met = (marked.where("crowded").select("fingerprint").distinct()
           .select("fingerprint", F.explode(around).alias("change"))
           .groupBy(F.col("fingerprint").bitwiseXOR(F.col("change")).alias("point"))
           .agg(F.collect_set("fingerprint").alias("here"))  # at most 65
           .where(F.size("here") > 1)
           .select(F.explode("here").alias("text_id"), F.array_min("here").alias("root")).where("text_id <> root"))
    return compared.union(met).distinct()


def simhash_components(docs: DataFrame, partitions: int = 3, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``DISTANCE`` bits; ``component_id`` is the
    smallest ``doc_id`` that can be reached over links. Texts are read whole, with only A to Z lower-cased.
    Null texts and texts without a word have the fingerprint 0 and are linked like any other. Repeated rows
    each give a row. A null ``doc_id`` takes part but names no component. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint long").write.parquet(f"{path}/docs")
    prints = spark.read.parquet(f"{path}/docs")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    reached = classes(find_links(texts, partitions, crowd)).withColumnRenamed("text_id", "fingerprint")
    placed = texts.join(reached, "fingerprint", "left").withColumn("class_id", F.coalesce("class_id", "fingerprint"))
    smallest = placed.groupBy("class_id").agg(F.min("first_id").alias("component_id"))
    return (prints.join(placed.join(smallest, "class_id"), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
