"""Near-duplicate texts: a similarity join on word shingles through a MinHash LSH forest.

Texts are sets of five-word shingles. Equal sets form one text with copies. Every tree of the forest
labels a text with a sequence of min-hashes, which makes a prefix trie. Two texts are compared if they
share a prefix in some tree; it is as long as pairs at the threshold still meet with the target recall.
All texts below such a node are compared, by the exact Jaccard similarity of whole shingle sets.

A pair counts in the first tree where it meets. Each node gives a sum per text instead of its pairs, so
a group of n texts makes at most n rows per tree instead of n * n.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.texts import as_bytes, slices
from terrastat.session import scratch_path


@dataclass(frozen=True)
class Forest:
    similarity: float = 0.8
    words: int = 5
    trees: int = 12
    depth: int = 8
    #: Chance that a pair exactly at the threshold meets.
    recall: float = 0.998
    #: Texts compared in one task; larger nodes are split into pairs of blocks.
    block: int = 3000

    @property
    def shortest(self) -> int:
        """The longest prefix at which a pair at the threshold meets with the target recall."""
        fits = [n for n in range(1, self.depth + 1)
                if 1 - (1 - self.similarity**n) ** self.trees >= self.recall]
        return max(fits, default=1)


@lru_cache(maxsize=2)
def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return (draw.integers(0, 1 << 32, n, np.uint64).astype(np.uint32) | np.uint32(1),
            draw.integers(0, 1 << 32, n, np.uint64).astype(np.uint32))


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    split = text.split()
    if not split:
        return np.zeros(0, np.uint32)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    runs = max(1, len(hashes) - words + 1)
    mixed = np.zeros(runs, np.uint64)
    for at in range(min(words, len(hashes))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def labels(found: np.ndarray, forest: Forest) -> np.ndarray:
    """Min-hashes by tree and depth, as deep as texts are compared."""
    factor, offset = (x.reshape(forest.trees, forest.depth)[:, :forest.shortest].ravel()
                      for x in _multipliers(forest.trees * forest.depth))
    out = np.full(len(factor), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(found), 2048):  # a slice stays in the processor's cache
        some = found[start:start + 2048]
        for k in range(len(factor)):
            out[k] = min(out[k], ((some ^ offset[k]) * factor[k]).min())
    return out.reshape(forest.trees, forest.shortest)


def _fingerprint(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for raw in as_bytes(batch.column("text")):
            found = shingles(raw or b"", forest.words)
            data = found.tobytes()
            rows.append((xxhash.xxh3_128_digest(data) if data else None, data,
                         labels(found, forest).tobytes() if data else None))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), *(pa.array(x, pa.binary()) for x in zip(*rows, strict=True))],
            names=["doc_id", "text_hash", "text_key", "shingles", "labels"])


def _overlaps(found: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Shingles that texts have in common, by row (``low``) and column (``high``)."""
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    flat = np.concatenate(found)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
    counts = np.diff(np.r_[starts, len(flat)])
    owner, counts = owner[np.repeat(counts > 1, counts)], counts[counts > 1]
    ends = np.r_[0, np.cumsum(counts)]
    out = np.zeros((len(low), len(high)), np.float32)
    same = low is high
    for start in range(0, len(counts), 2048):
        some = counts[start:start + 2048]
        matrix = np.zeros((len(found), len(some)), np.float32)
        matrix[owner[ends[start]:ends[start + len(some)]], np.repeat(np.arange(len(some)), some)] = 1
        rows = matrix[low]
        out += rows @ (rows if same else matrix[high]).T
    return out


def link(found: list[np.ndarray], earlier: np.ndarray, forest: Forest,
         side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """By text below one node of a tree: the number of its links, and the first text that it is
    linked to, directly or through others.

    ``found`` holds shingles and ``earlier`` the nodes of each text in the trees before; texts that
    met there are left to those trees. With ``side``, only texts of different sides are compared.
    """
    low = high = np.arange(len(found))
    if side is not None:
        low, high = np.flatnonzero(~side), np.flatnonzero(side)
    fresh = np.ones((len(low), len(high)), bool)
    for nodes in earlier.T:
        fresh &= nodes[low][:, None] != nodes[high][None, :]
    if side is None:
        np.fill_diagonal(fresh, False)
    near = np.zeros((len(found), len(found)), bool)
    if fresh.any():
        sizes = np.array([len(x) for x in found])
        common = _overlaps(found, low, high)
        for at, row in enumerate(low):
            alike = common[at] / (sizes[row] + sizes[high] - common[at])
            near[row, high] = fresh[at] & (alike >= forest.similarity - 1e-6)
        if side is not None:
            near |= near.T
    first, free = np.arange(len(found)), np.ones(len(found), bool)
    for start in range(len(found)):
        reached = np.array([start]) if free[start] else []
        while len(reached):
            first[reached], free[reached] = start, False
            reached = np.flatnonzero(near[reached].any(0) & free)
    return near.sum(1), first


def _by_tree(forest: Forest) -> Column:
    """The node of a text in every tree, from its ``labels``."""
    width = 4 * forest.shortest
    return F.array(*(F.xxhash64(F.expr(f"substring(labels, {1 + tree * width}, {width})")) for tree in range(forest.trees)))


def _nodes(texts: DataFrame, forest: Forest) -> DataFrame:
    """``text_id``, ``tree``, ``node`` and the blocks ``own``, ``low`` and ``high`` of texts that share a node.

    Where several trees put the same texts together, one of them is enough.
    """
    members = texts.select("text_id", "text_key", F.posexplode(_by_tree(forest)).alias("tree", "node"))
    groups = (members.groupBy("tree", "node")
              .agg(F.count("*").alias("n"), F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("who"))
              .where("n > 1").groupBy("n", "who").agg(F.min(F.struct("tree", "node")).alias("own"))
              .select("own.tree", "own.node", F.ceil(F.col("n") / forest.block).cast("int").alias("parts")))
    placed = members.join(groups, ["tree", "node"]).withColumn(
        "own", F.pmod(F.xxhash64("text_id", F.lit(3)), F.col("parts")).cast("int"))
    # Of a split node, every pair of blocks meets once.
    return placed.select("text_id", "text_key", "tree", "node", "own", F.inline(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
            F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))))


def find_links(texts: DataFrame, prints: DataFrame, forest: Forest) -> DataFrame:
    """``text_id``, ``n_links`` and ``root`` of linked texts by node: how many links a text has there,
    and the smallest text that it is linked to, directly or through others.

    ``texts`` has labels alone; shingles, the bulk of the data, are fetched from ``prints`` once.
    """
    sets = prints.select(F.col("doc_id").alias("text_id"), "text_key", "shingles", "labels")
    gathered = _nodes(texts, forest).join(sets, ["text_id", "text_key"]).select(
        "tree", "node", "low", "high", "own", "text_id", "shingles",
        F.slice(_by_tree(forest), F.lit(1), F.col("tree")).alias("earlier"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("text_id").sort_values("text_id")
        found = [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        n_links, first = link(found, np.stack(rows["earlier"].to_numpy()), forest,
                              None if low == high else rows["own"].to_numpy() == high)
        ids = rows["text_id"].to_numpy()
        linked = n_links > 0
        return pd.DataFrame({"text_id": ids[linked], "n_links": n_links[linked], "root": ids[first[linked]]})

    return gathered.groupBy("tree", "node", "low", "high").applyInPandas(
        compare, "text_id long, n_links long, root long")


def classes(links: DataFrame) -> DataFrame:
    """``text_id`` and the smallest id (``class_id``) of each connected component of links.

    Texts of one node hang on its root, so few steps are needed: each hands the smallest class on to
    the neighbours and then takes over the class of that class.
    """
    stars = links.select(F.col("text_id").alias("u"), F.col("root").alias("v"))
    both = stars.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
                        .alias("e")).select("e.*").distinct().checkpoint()
    state = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("c")).checkpoint()
    while True:
        near = (both.join(state.select(F.col("u").alias("v"), F.col("c").alias("near")), "v")
                .select("u", "near", F.lit(None).cast("long").alias("c")))
        own = state.select("u", F.col("c").alias("near"), "c")
        lower = near.union(own).groupBy("u").agg(F.min("near").alias("low"), F.min("c").alias("c"))
        above = state.select(F.col("u").alias("low"), F.col("c").alias("top"))
        new = lower.join(above, "low").select("u", "c", F.least("low", "top").alias("next")).checkpoint()
        state = new.select("u", F.col("next").alias("c"))
        if new.where("next < c").isEmpty():
            return state.select(F.col("u").alias("text_id"), F.col("c").alias("class_id"))


def near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` of every document.

    Documents of one class are linked, directly or through others, by a similarity of at least
    ``forest.similarity``; ``class_id`` is the smallest ``doc_id`` among them. ``n_links`` counts the
    other texts that are so similar to the document's own, and ``n_copies`` the other documents with
    the same shingles. Null texts and texts without a word are alone in their class. Only ``doc_id`` and
    ``text`` are read.
    """
    return _judged(docs, forest, scratch_path(docs.sparkSession, "shingles")).drop("text_hash")


def _judged(docs: DataFrame, forest: Forest, path: str) -> DataFrame:
    """The columns of ``near_duplicates`` and ``text_hash``, which tells the texts of one ``doc_id`` apart.
    ``path`` is a new folder for the shingles, which the result is read from."""
    spark = docs.sparkSession
    (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        partial(_fingerprint, forest=forest), "doc_id long, text_hash long, text_key binary, shingles binary, labels binary")
     .write.option("compression", "zstd").parquet(path))
    prints = spark.read.parquet(path)
    keyed = prints.where("text_key is not null")
    copies = keyed.groupBy("text_key").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n"))
    # One row of each text; equal rows of one document count once.
    texts = (keyed.select("doc_id", "text_key", "labels")
             .join(copies.select(F.col("text_id").alias("doc_id"), "text_key"), ["doc_id", "text_key"])
             .select(F.col("doc_id").alias("text_id"), "text_key", "labels").dropDuplicates(["text_id"]))
    links = find_links(texts, keyed, forest).checkpoint()
    degrees = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    found = copies.join(classes(links), "text_id", "left").join(degrees, "text_id", "left").select(
        "text_key", F.coalesce("class_id", "text_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("n") - 1).alias("n_copies"))
    return prints.select("doc_id", "text_hash", "text_key").join(found, "text_key", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(0)).alias("n_copies"))


def keep_one(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One document of each class, with all columns: that with the smallest ``doc_id``, and a single row
    of it if the same text was delivered repeatedly."""
    spark = docs.sparkSession
    path = scratch_path(spark, "shingles")
    others = (_judged(docs, forest, path).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.min("class_id").alias("_class"), F.count("*").alias("_rows"))
              .where("_class < _id or _rows > 1").checkpoint())
    shingles = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)  # made above, and no longer read
    shingles.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(shingles, True)
    same = (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    repeated = others.where("_class = _id")
    if repeated.isEmpty():
        return docs.join(others, same, "left_anti")
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others, same, "left_anti").union(once).select(docs.columns)
