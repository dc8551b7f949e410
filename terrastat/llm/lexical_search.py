"""Ranked lexical search with the Best Position Algorithm.

The table is searched in shards of bounded size. In a shard every term has an impact list: the documents
that hold it, by falling share of the score. For each query all lists are read from the top in parallel.
A document met in one list is looked up directly in the others, which tells its whole score and also its
positions there. The best position of a list is the last one up to which every position has been seen,
by reading or by look-up. No unseen document can score more than the impacts at the best positions
together, so the search stops once that sum is below the score of the last document to return. A sum equal
to it isn't enough: an unseen document could tie and have the smaller id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.texts import as_bytes, slices

#: Postings and documents of a shard, which bound the memory of a task.
SHARD_POSTINGS = 2_000_000
SHARD_DOCUMENTS = 50_000
#: Queries searched together; their terms are sent to every task.
QUERY_BLOCK = 5_000
#: Positions read from each list at first; the number doubles with every step.
STEP = 16

#: Digits, letters and all bytes of characters beyond ASCII stay; A to Z become lower case.
_FOLD = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split() if text else []


@dataclass(frozen=True)
class Queries:
    ids: list[int]
    #: Distinct terms of each query and how often it has them.
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: dict[bytes, int]


def read_queries(rows: list) -> Queries:
    vocabulary: dict[bytes, int] = {}
    ids, found, repeats = [], [], []
    for item_id, text in rows:
        counts = Counter(terms(text.encode() if text else None))
        if counts:
            ids.append(item_id)
            found.append(np.array([vocabulary.setdefault(term, len(vocabulary)) for term in counts]))
            repeats.append(np.array(list(counts.values())))
    return Queries(ids, found, repeats, vocabulary)


@dataclass(frozen=True)
class Shard:
    """Occurrences of query terms in some documents, ordered by term and document."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray


def shards(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[Shard]:
    ids, lengths, held, size = [], [], [], 0

    def close() -> Shard:
        keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(keys, kind="stable")
        return Shard(np.array(ids, object), np.array(lengths), keys[order] >> 32, keys[order] & 0xFFFFFFFF, counts[order])

    for batch in slices(batches):
        for doc_id, raw in zip(batch.column("doc_id").to_pylist(), as_bytes(batch.column("text")), strict=True):
            words = terms(raw)
            if not words:
                continue
            known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            term, count = np.unique(known[known >= 0], return_counts=True)
            held.append((term << 32 | len(ids), count))
            ids.append(doc_id)
            lengths.append(len(words))
            size += len(term)
            if size >= SHARD_POSTINGS or len(ids) >= SHARD_DOCUMENTS:
                yield close()
                ids, lengths, held, size = [], [], [], 0
    if ids:
        yield close()


def _count(batches: Iterator[pa.RecordBatch], queries) -> Iterator[pa.RecordBatch]:
    """``term`` and ``n``: documents by query term; -1 stands for all documents and -2 for all their terms."""
    vocabulary = queries.value.vocabulary
    found = np.zeros(len(vocabulary), np.int64)
    documents = words = 0
    for shard in shards(batches, vocabulary):
        found += np.bincount(shard.term, minlength=len(vocabulary))
        documents += len(shard.lengths)
        words += int(shard.lengths.sum())
    yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *range(len(found))], pa.int64()),
                                      pa.array([documents, words, *found.tolist()], pa.int64())], names=["term", "n"])


@dataclass(frozen=True)
class ImpactList:
    """Documents that hold a term: by falling impact, and by number for direct look-ups."""

    impacts: np.ndarray
    docs: np.ndarray
    sorted_docs: np.ndarray
    positions: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the ``wanted`` documents are in the list, and at what positions."""
        at = np.minimum(np.searchsorted(self.sorted_docs, wanted), len(self.sorted_docs) - 1)
        there = self.sorted_docs[at] == wanted
        return there, self.positions[at[there]]


def impact_lists(shard: Shard, documents: int, words: int, weights: np.ndarray) -> dict[int, ImpactList]:
    """The lists of all terms in a shard that add to a score."""
    # In Python's numbers where the product of counts could leave 64 bits.
    most = 75 * int(shard.lengths.max()) * documents
    length = shard.lengths if most < 1 << 63 else shard.lengths.astype(object)
    measure = (25 + 75 * length * documents // max(words, 1)).astype(np.int64)
    impact = weights[shard.term] * (1_000_000_000 * shard.count // (1000 * shard.count + 8 * measure[shard.doc]))
    borders = np.flatnonzero(np.diff(shard.term, prepend=-1, append=-1))
    lists = {}
    for start, end in zip(borders[:-1], borders[1:], strict=True):
        if weights[shard.term[start]] > 0:
            order = np.argsort(-impact[start:end], kind="stable")
            positions = np.empty(len(order), np.int64)
            positions[order] = np.arange(len(order))
            docs = shard.doc[start:end]
            lists[int(shard.term[start])] = ImpactList(impact[start:end][order], docs[order], docs, positions)
    return lists


def best_positions(lists: list[ImpactList], repeats: list[int], doc_ids: np.ndarray, top: int,
                   ) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and score of the ``top`` documents, highest first and ties to smaller ids, and how many
    documents were looked up."""
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]  # the last place is never seen
    known = np.zeros(len(doc_ids), bool)
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    looked_up, start, step = 0, 0, STEP
    while True:
        fresh = np.unique(np.concatenate([x.docs[start:start + step] for x in lists]))
        fresh = fresh[~known[fresh]]
        known[fresh] = True
        looked_up += len(fresh)
        total = np.zeros(len(fresh), np.int64)
        limit = 0
        for entry, times, met in zip(lists, repeats, seen, strict=True):
            there, positions = entry.find(fresh)
            total[there] += times * entry.impacts[positions]
            met[positions] = True
            best = int(met.argmin()) - 1
            # All documents of a list read to its end are known, so it adds nothing to an unseen one.
            limit += times * int(entry.impacts[max(best, 0)]) if best + 1 < len(entry.docs) else 0
        docs, scores = np.concatenate([docs, fresh]), np.concatenate([scores, total])
        if len(docs) > top:
            kept = scores >= np.partition(scores, -top)[-top]
            docs, scores = docs[kept], scores[kept]
        start, step = start + step, step * 2
        if start >= max(len(x.docs) for x in lists) or (len(docs) >= top and limit < scores.min()):
            order = sorted(range(len(docs)), key=lambda i: (-scores[i], doc_ids[docs[i]] is None, doc_ids[docs[i]]))[:top]
            return docs[order], scores[order], looked_up


def _search(batches: Iterator[pa.RecordBatch], queries, documents: int, words: int, weights: np.ndarray,
            top: int) -> Iterator[pa.RecordBatch]:
    asked = queries.value
    for shard in shards(batches, asked.vocabulary):
        lists = impact_lists(shard, documents, words, weights)
        items, found, scores = [], [], []
        for item_id, own, repeats in zip(asked.ids, asked.terms, asked.repeats, strict=True):
            here = [(lists[term], times) for term, times in zip(own.tolist(), repeats.tolist(), strict=True) if term in lists]
            if here:
                docs, score, _ = best_positions(*map(list, zip(*here, strict=True)), shard.doc_ids, top)
                items += [item_id] * len(docs)
                found += shard.doc_ids[docs].tolist()
                scores += score.tolist()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (items, found, scores)],
                                         names=["item_id", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents of each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. A term that is rare among
    documents weighs more, its repeats in a document count less and less, and long documents are marked down;
    a term that a query has twice counts twice. Only scores above 0 are returned, ties rank by ``doc_id``.
    Null and empty texts match nothing. Repeated documents are ranked each; of repeated queries with one
    ``item_id``, the smallest text is used. Further columns are ignored.

    Queries are sent to the tasks in blocks of ``QUERY_BLOCK``, so their number isn't bounded.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    asked = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        terms_here = read_queries(rows)
        shared = spark.sparkContext.broadcast(terms_here)
        counts = dict(docs.mapInArrow(partial(_count, queries=shared), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())  # one row for each term of the block
        documents, words = counts.get(-1, 0), counts.get(-2, 0)
        held = np.array([counts.get(term, 0) for term in range(len(terms_here.vocabulary))], np.float64)
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
        found.append(docs.mapInArrow(
            partial(_search, queries=shared, documents=documents, words=words, weights=weights, top=top),
            "item_id long, doc_id long, score long"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, found).where("score > 0").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
