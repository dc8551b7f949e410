"""Token files: the ids of a corpus in document order, entropy-coded in independent blocks.

A token file is a Parquet file, which any store that Spark writes can hold, and of which a failed
task leaves nothing. Each row is a segment of whole documents, coded by ``rans``, with the
documents' ids and lengths and its place in the shard. Shards follow each other by document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.llm import rans
from terrastat.llm.texts import slices
from terrastat.llm.tokens import word_encoder

#: Ids coded with one table, if documents are shorter.
SEGMENT = 1 << 21
FILE = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                  ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                  ("coded", pa.binary())])
COLUMNS = "shard int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, shard = word_encoder(tokenizer), TaskContext.get().partitionId()
    end = np.array([end_id], np.uint32)
    first, held, docs, lengths, size = 0, [], [], [], 0

    def segment() -> pa.RecordBatch:
        row = {"shard": shard, "first": first, "n_tokens": size, "doc_ids": docs, "lengths": lengths,
               "coded": rans.encode(np.concatenate(held).astype(np.uint32))}
        return pa.RecordBatch.from_pylist([row], FILE)

    for batch in slices(batches, limit=1 << 20):
        ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        for doc, own in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
            held += (own, end)
            docs.append(doc)
            lengths.append(len(own) + 1)
            size += len(own) + 1
        if size >= SEGMENT:
            yield segment()
            first, held, docs, lengths, size = first + size, [], [], [], 0
    if docs:
        yield segment()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, by ascending ``doc_id``.

    ``path`` is a new folder that all executors reach, ``tokenizer`` a file of the tokenizers
    library. A null text counts as empty; repeated rows are written one after the other; only
    ``doc_id`` and ``text`` are read.
    """
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(partial(_encode, tokenizer=tokenizer, end_id=end_id), COLUMNS)
     .write.option("compression", "none").parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, first, _, docs, lengths, coded = (column[row].as_py() for column in batch.columns)
            ids = rans.decode(coded).astype("<u4")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                 pa.array(starts + first, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document its ``start`` in the corpus, ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.schema(COLUMNS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
              .select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shard_start")))
    found = files.mapInArrow(_decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
