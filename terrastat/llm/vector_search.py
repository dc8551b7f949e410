"""Nearest neighbours by inner product with an inverted multi-index.

Each vector is cut into two halves, and k-means quantises the halves separately, so k centroids a
half make k * k cells. A query visits centroid pairs in order of the sum of its halves' inner
products with them, taken from a heap, until the visited cells hold enough of the index. All their
entries are then ranked by the exact inner product.

How much of the index is enough is measured on the sample that the centroids come from: clustered
vectors need few cells, shapeless ones many.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.texts import spread

#: Vectors that centroids, shares and bounds are taken from.
SAMPLE = 8192
#: Entries of a cell that are compared in one task.
BLOCK = 4096
CELL_ENTRIES = 256
#: Share of true neighbours that the visited cells must hold in the sample.
RECALL = 0.97


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared: of the most frequent
    dimension, finite and not zero."""
    numbers = F.col("embedding").cast("array<double>")
    fine = (vectors.select("vec_id", numbers.alias("embedding"))
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                   & F.exists("embedding", lambda x: x != 0)))
    sizes = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    found = sizes.collect()
    return fine.where(F.size("embedding") == (found[0].n if found else 0))


def k_means(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    draw = np.random.default_rng(0)
    centroids = points[draw.choice(len(points), k, replace=False)]
    for _ in range(steps):
        own = nearest(points, centroids)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray
    #: Entries by cell, in the whole table.
    sizes: np.ndarray
    #: Share of the entries that a query visits.
    share: float

    def cells(self, points: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return (nearest(points[:, :half], self.first) * len(self.second)
                + nearest(points[:, half:], self.second))

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Cells by falling sum of the halves' inner products."""
        half = self.first.shape[1]
        one, two = self.first @ query[:half], self.second @ query[half:]
        by_one, by_two = np.argsort(-one, kind="stable"), np.argsort(-two, kind="stable")
        heap, seen = [(-one[by_one[0]] - two[by_two[0]], 0, 0)], {(0, 0)}
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(by_one[i] * len(two) + by_two[j])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(one) and b < len(two) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-one[by_one[a]] - two[by_two[b]], a, b))


def fit(vectors: DataFrame, entries: int, top: int) -> MultiIndex:
    """Centroids and the share to visit, from a sample of ``SAMPLE`` vectors by a hash of the id."""
    rows = vectors.orderBy(spread("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    sample, ids = np.stack(rows["embedding"].to_numpy()), rows["vec_id"].to_numpy()
    half = sample.shape[1] // 2
    k = int(np.clip(np.sqrt(entries / CELL_ENTRIES), 1, min(256, len(sample))))
    index = MultiIndex(k_means(sample[:, :half], k), k_means(sample[:, half:], k), sample, ids,
                       np.zeros(k * k, np.int64), 1.0)
    cells = index.cells(sample)
    held = np.bincount(cells, minlength=k * k)
    needed = []
    for row in range(min(256, len(sample))):
        scores = sample @ sample[row]
        scores[row] = -np.inf
        best = np.argsort(-scores)[:top]
        order = np.fromiter(index.visits(sample[row]), np.int64)
        share = np.empty(k * k)
        share[order] = np.cumsum(held[order]) / len(sample)
        needed.append(share[cells[best]])
    return MultiIndex(index.first, index.second, sample, ids, held,
                      float(np.quantile(np.concatenate(needed), RECALL)))


def _assign(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            points = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            cells = index.value.cells(points.reshape(batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())],
                                             names=["vec_id", "embedding", "cell"])


def _route(batches: Iterator[pa.RecordBatch], index, top: int) -> Iterator[pa.RecordBatch]:
    """A row for each query and block of entries it visits. ``least`` is a score that ``top``
    other vectors of the sample reach in the visited cells, so nothing below it can be among the nearest there."""
    index = index.value
    sample_cells = index.cells(index.sample)
    blocks = -(-index.sizes // BLOCK)
    limit = index.share * index.sizes.sum()
    schema = pa.schema([("cell", pa.int64()), ("block", pa.int64()), ("query_id", pa.int64()),
                        ("embedding", pa.list_(pa.float64())), ("least", pa.float64())])
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = []
            for query, vector in zip(batch.column("vec_id")[start:start + 64].to_pylist(),
                                     batch.column("embedding")[start:start + 64].to_pylist(), strict=True):
                point = np.array(vector)
                seen, visited = 0, np.zeros(len(index.sizes), bool)
                for cell in index.visits(point):
                    if seen >= max(limit, top + 1):
                        break
                    seen += index.sizes[cell]
                    visited[cell] = True
                scores = index.sample[visited[sample_cells] & (index.sample_ids != query)] @ point
                least = np.partition(scores, -top)[-top] - 1e-9 if len(scores) >= top else -np.inf
                rows += [(cell, block, query, vector, least)
                         for cell in np.flatnonzero(visited).tolist() for block in range(blocks[cell])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema)


def best(queries: np.ndarray, own: np.ndarray, least: np.ndarray, entries: np.ndarray, ids: np.ndarray,
         top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of each query's nearest entries, ties to smaller ids."""
    rough = queries @ entries.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    if len(ids) > top:
        least = np.maximum(least, np.partition(rough, -top, axis=1)[:, -top] - 1e-9)
    row, at = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
    score = (queries[row] * entries[at]).sum(1)  # summed alike for equal vectors, unlike the product
    order = np.lexsort((ids[at], -score, row))
    row, at, score = row[order], at[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < top], ids[at[rank < top]], score[rank < top]


def search(vectors: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``top`` nearest vectors found.

    Both tables have ``vec_id`` and ``embedding``; queries are rows of the index and never find
    their own id. Vectors that are null, zero or hold null or non-finite components take no part.
    Equal scores rank by id.
    """
    vectors = usable(vectors)
    schema = "query_id long, rank int, vec_id long, score double"
    entries = vectors.count()
    if not entries:
        return vectors.sparkSession.createDataFrame([], schema)
    context = vectors.sparkSession.sparkContext
    index = fit(vectors, entries, top)
    cells = vectors.mapInArrow(partial(_assign, index=context.broadcast(index)),
                               "vec_id long, embedding array<double>, cell long")
    sizes = np.zeros_like(index.sizes)
    for cell, n in cells.groupBy("cell").count().collect():  # at most 256 * 256 cells
        sizes[cell] = n
    shared = context.broadcast(MultiIndex(index.first, index.second, index.sample, index.sample_ids,
                                          sizes, index.share))
    asked = vectors.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "embedding")
    routed = asked.mapInArrow(
        partial(_route, index=shared, top=top),
        "cell long, block long, query_id long, embedding array<double>, least double")
    blocks = F.element_at(F.lit([int(x) for x in -(-sizes // BLOCK)]), (F.col("cell") + 1).cast("int"))
    placed = cells.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks.cast("long")))

    def compare(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(entries) and len(asked):
            ids, points = entries["vec_id"].to_numpy(), np.stack(entries["embedding"].to_numpy())
            for start in range(0, len(asked), 1024):
                some = asked.iloc[start:start + 1024]
                own = some["query_id"].to_numpy()
                row, near, score = best(np.stack(some["embedding"].to_numpy()), own,
                                        some["least"].to_numpy(), points, ids, top)
                for name, values in zip(found, (own[row], near, score), strict=True):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(x) if x else [] for name, x in found.items()})

    near = (placed.groupBy("cell", "block").cogroup(routed.groupBy("cell", "block"))
            .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
