"""Packing documents into sequences of fixed length by fitting patterns to the length histogram.

Only how often each length occurs matters for packing, and that table is no longer than a sequence.
Patterns of up to four lengths that fill a sequence exactly are enumerated; non-negative least
squares finds how often to repeat each so that together they use up the histogram. The repeats are
rounded down, and what is left is packed by filling each sequence with the longest pieces that fit.
Pieces then take their places by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.texts import slices
from terrastat.llm.tokens import rank_encoder

CAPACITY = 2048
#: Patterns tried besides the pairs, and steps of the solver.
PATTERNS, STEPS = 24_000, 600
#: Pieces of one length ranked together.
GROUP = 20_000


def _enumerate(counts: np.ndarray, capacity: int, most: int) -> np.ndarray:
    """Rows of up to four lengths (0 for none) that occur and add up to the capacity."""
    lengths = np.flatnonzero(counts[:capacity])
    if not len(lengths):
        return np.zeros((0, 4), np.int64)
    draw = np.random.default_rng(0)
    share = counts[lengths] / counts[lengths].sum()
    found = [np.stack([lengths, capacity - lengths, 0 * lengths, 0 * lengths], 1)]
    for free in (2, 3):  # these are drawn, and the last length follows from them
        some = np.zeros((4 * most, 4), np.int64)
        some[:, :free] = draw.choice(lengths, (4 * most, free), p=share)
        some[:, free] = capacity - some.sum(1)
        found.append(some[some[:, free] > 0])
    rows = [np.unique(np.sort(x, 1), axis=0) for x in found]
    rows = [x[(counts[x] > 0).all(1, where=x > 0)] for x in rows]
    return np.concatenate([rows[0], *(draw.permutation(x)[:most // 2] for x in rows[1:])])


def _fit(patterns: np.ndarray, counts: np.ndarray, steps: int) -> np.ndarray:
    """Repeats x >= 0 that minimise the distance of the patterns' lengths from the histogram,
    by accelerated projected gradients; each length counts relative to its frequency."""
    weight = np.where(counts > 0, 1 / np.sqrt(np.maximum(counts, 1)), 0.0)
    weight[0] = 0
    flat, scale = patterns.ravel(), weight[patterns]
    use = lambda x: np.bincount(flat, (x[:, None] * scale).ravel(), len(counts))
    back = lambda r: (r[patterns] * scale).sum(1)
    goal = counts * weight
    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = back(use(probe))
        size = np.linalg.norm(probe)
        probe /= size
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - back(use(ahead) - goal) / (1.02 * size), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often to repeat them, for ``counts[length]`` pieces."""
    left = np.array(counts, np.int64)
    chosen: list[tuple[tuple[int, ...], int]] = []

    def take(pattern: tuple[int, ...], most: int) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        n = int(min(most, (left[lengths] // times).min()))
        if n > 0:
            left[lengths] -= n * times
            chosen.append((pattern, n))

    if left[capacity]:
        take((capacity,), left[capacity])
    patterns = _enumerate(left, capacity, PATTERNS)
    if len(patterns):
        repeats = _fit(patterns, left.astype(float), STEPS)
        for row in np.argsort(-repeats, kind="stable"):
            if repeats[row] < 1:
                break
            take(tuple(int(x) for x in patterns[row][::-1] if x), int(repeats[row]))
    while (there := np.flatnonzero(left)).size:
        pattern, space, trial = [], capacity, left.copy()
        while (fits := there[:np.searchsorted(there, space, "right")]).size:
            fits = fits[trial[fits] > 0]
            if not fits.size:
                break
            pattern.append(int(fits[-1]))
            trial[fits[-1]] -= 1
            space -= pattern[-1]
        take(tuple(pattern), int(left.max()))
    return chosen


def _places(chosen: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length, rows of (first rank, its sequence, offset): later ranks take later repeats."""
    places, taken, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, n in chosen:
        offset = 0
        for length in pattern:
            places[length].append((taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return {length: np.array(rows) for length, rows in places.items()}


def _place(batches: Iterator[pa.RecordBatch], places) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        ranks = batch.column("place_rank").to_numpy()
        out = np.zeros((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            rows = places.value[int(length)]
            at = np.searchsorted(rows[:, 0], ranks[own], "right") - 1
            out[:, own] = rows[at, 1] + ranks[own] - rows[at, 0], rows[at, 2]
        keep = [name for name in batch.schema.names if name != "place_rank"]
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in keep), *map(pa.array, out)],
                                         names=[*keep, "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` there.

    ``pieces`` is a table, read twice, with ``doc_id``, ``piece`` and a ``length`` from 1 to
    ``capacity``. Sequences are filled from offset 0 without gaps.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))
    groups = max(1, int(counts.max()) // GROUP)
    grouped = pieces.withColumn("place_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("place_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "place_group").count()
              .select("length", "place_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    order = Window.partitionBy("length", "place_group").orderBy("doc_id", "piece")
    ranked = (grouped.withColumn("place", F.row_number().over(order) - 1)
              .join(firsts, ["length", "place_group"])
              .select(*pieces.columns, (F.col("first") + F.col("place")).alias("place_rank")))
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return ranked.mapInArrow(partial(_place, places=places), fields + ", sequence_id long, offset long")


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int,
         capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = rank_encoder(tokenizer)
    for batch in slices(batches, limit=1 << 20):
        rows = []
        texts = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        for doc, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
            ids = np.append(ids, end_id).astype("<u4")
            start, end, piece = 0, (len(ids) - 1) % capacity + 1, 0
            while start < len(ids):
                rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                start, end, piece = end, end + capacity, piece + 1
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """The ids of whole texts and an end id, cut only where they exceed a sequence.

    Of a longer document the first piece takes what full pieces leave over. A null text counts as
    empty and gives the end id alone; only ``doc_id`` and ``text`` are read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_cut, tokenizer=tokenizer, end_id=end_id, capacity=capacity),
        "doc_id long, piece long, start long, length long, ids_crc32 long")
