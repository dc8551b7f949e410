"""Whitening of embeddings with Spark MLlib's distributed block matrices.

The centred vectors are the rows of a matrix in blocks, and its transpose times itself gives the scatter
of all dimensions. The scatter is small, so its eigenvectors are found locally. A second product, of the
blocks and the whitening matrix, projects every vector.

A product gathers the blocks of one result block in one task. The blocks are therefore dealt over a
square grid of results, each the scatter of a part of the vectors, and the projection runs over a grid as
well, with the whitening matrix on its diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.session import scratch_path

#: Vectors of a block.
BLOCK = 512
COMPONENTS = 32
#: Entries become whole numbers in steps of 1/64, moved up by OFFSET.
STEPS, OFFSET = 64, 1_000_000

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of all vectors with only finite entries."""
    entry = F.col("embedding").cast("array<double>")
    finite = (F.size("embedding") > 0) & F.forall(
        entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.when(finite, F.transform(entry, lambda c: F.floor(c * STEPS) + OFFSET))
    return vectors.select("vec_id", whole.alias("x")).where("x is not null")


def dimension_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors of the most frequent length and the sum of each of their dimensions."""
    sums = (vectors.select(F.size("x").alias("length"), F.posexplode("x"))
            .groupBy("length", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("total")))
    common = sums.where("pos = 0").orderBy(F.desc("n"), "length").limit(1).collect()
    if not common:
        return 0, np.zeros(0, np.int64)
    rows = sums.where(F.col("length") == common[0].length).orderBy("pos").collect()  # one for each dimension
    return common[0].n, np.array([row.total for row in rows])


def _centred_blocks(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of centred vectors by column, with the ids and squared deviations of their rows.

    The last block of a task is filled up with zeros, which add nothing to a scatter.
    """
    ids, gaps, number = [], [], 0

    def block() -> pa.RecordBatch:
        gap = np.array(gaps, np.int64)
        squares = np.square(gap, dtype=np.float64).sum(1)
        deviation = [int(exact) if rough < 2.0**63 else None
                     for exact, rough in zip(np.square(gap).sum(1), squares, strict=True)]
        values = np.zeros((BLOCK, len(sums)))
        values[:len(gap)] = gap / n
        return pa.RecordBatch.from_pydict({
            "place": pa.array([number], pa.int64()), "ids": pa.array([ids], pa.list_(pa.int64())),
            "deviations": pa.array([deviation], pa.list_(pa.int64())),
            "values": pa.array([values.ravel(order="F")], pa.list_(pa.float64()))})

    for batch in batches:
        if not batch.num_rows:
            continue
        gap = n * batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1) - sums
        for vec_id, row in zip(batch.column("vec_id").to_pylist(), gap, strict=True):
            ids.append(vec_id)
            gaps.append(row)
            if len(ids) == BLOCK:
                yield block()
                ids, gaps, number = [], [], number + 1
    if ids:
        yield block()


def write_blocks(vectors: DataFrame, n: int, sums: np.ndarray, path: str) -> DataFrame:
    """The blocks as a table, numbered from 0 without gaps."""
    spark = vectors.sparkSession
    (vectors.where(F.size("x") == len(sums)).mapInArrow(
        partial(_centred_blocks, n=n, sums=sums),
        "place long, ids array<long>, deviations array<long>, values array<double>")
     .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    blocks = spark.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = blocks.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return blocks.join(starts, "_part").withColumn("number", F.col("start") + F.col("place")).drop("_part", "start", "place")


def _matrices(blocks: DataFrame, width: int) -> RDD:
    """Number and matrix of each block."""
    return blocks.select("number", "values").rdd.map(lambda row: (row.number, DenseMatrix(BLOCK, width, row["values"])))


def _side(matrices: RDD) -> int:
    """Rows and columns of a grid with a cell for each task."""
    return int(np.ceil(np.sqrt(matrices.getNumPartitions())))


def scatter(blocks: DataFrame, count: int, width: int) -> np.ndarray:
    """The transpose of all rows times the rows: sums of products of two dimensions."""
    matrices = _matrices(blocks, width)
    side = _side(matrices)

    def dealt(by_row: bool) -> BlockMatrix:
        cells = matrices.map(lambda block: (
            (block[0], block[0] % side**2 // side if by_row else block[0] % side), block[1]))
        return BlockMatrix(cells, BLOCK, width, count * BLOCK, side * width)

    parts = dealt(True).transpose().multiply(dealt(False))
    return parts.blocks.map(lambda block: block[1].toArray()).treeReduce(np.add)


def project(blocks: DataFrame, count: int, matrix: np.ndarray) -> DataFrame:
    """``number`` and ``values`` of the blocks times ``matrix``."""
    width, kept = matrix.shape
    matrices = _matrices(blocks, width)
    side = min(_side(matrices), count)
    rows = BlockMatrix(matrices.map(lambda block: ((block[0] // side, block[0] % side), block[1])),
                       BLOCK, width, -(-count // side) * BLOCK, side * width)
    context = blocks.sparkSession.sparkContext
    factor = DenseMatrix(width, kept, matrix.ravel(order="F"))
    diagonal = BlockMatrix(context.parallelize(range(side)).map(lambda at: ((at, at), factor)),
                           width, kept, side * width, side * kept)
    found = rows.multiply(diagonal).blocks
    return found.map(lambda block: (block[0][0] * side + block[0][1], block[1].toArray().ravel(order="F").tolist())).toDF(
        "number long, values array<double>")


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors over the root of their eigenvalue as columns, and the share of the variance they explain,
    by falling eigenvalue. Directions without variance can't be whitened and are left out."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > 1e-12 * max(np.trace(covariance), 1e-300)]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance)


def _rows(batches: Iterator[pa.RecordBatch], n: int, explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    kept = len(explained)
    for batch in batches:
        for ids, deviations, values in zip(*(batch.column(name) for name in ("ids", "deviations", "values")), strict=True):
            ids, deviations = ids.values, deviations.values
            whitened = np.asarray(values.values).reshape(kept, BLOCK)[:, :len(ids)].T
            each = np.repeat(np.arange(len(ids)), kept)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, kept + 1), len(ids)), pa.int32()),
                "n": pa.array(np.full(len(each), n)), "deviation": deviations.take(pa.array(each)),
                "whitened": pa.array(whitened.ravel()), "explained": pa.array(np.tile(explained, len(ids))),
                "identity_error": pa.array(np.full(len(each), error))})


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, by falling variance of the components.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. ``whitened`` has mean 0 and
    variance 1 over all vectors and isn't correlated between components. ``explained`` is the component's
    share of all variance, and ``identity_error`` the largest difference between the covariance of the result
    and the identity matrix. ``deviation`` is the squared distance from the mean, times the square of the
    number ``n`` of vectors; null if it exceeds a long.

    Null and empty vectors and those with null or non-finite entries are left out, as are vectors of another
    length than the most frequent one. Repeated rows count as vectors each. Without any variance there is no
    component and so no row.
    """
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors)
    n, sums = dimension_sums(vectors)
    if not n:
        return spark.createDataFrame([], SCHEMA)
    path = scratch_path(spark, "whitening")
    blocks = write_blocks(vectors, n, sums, f"{path}/centred")
    count = blocks.count()
    matrix, explained = whitening_matrix(scatter(blocks, count, len(sums)) / n, components)
    if not len(explained):
        return spark.createDataFrame([], SCHEMA)
    project(blocks, count, matrix).write.parquet(f"{path}/whitened")
    whitened = spark.read.parquet(f"{path}/whitened")
    error = float(np.abs(scatter(whitened, count, len(explained)) / n - np.eye(len(explained))).max())
    return whitened.join(blocks.drop("values"), "number").select("ids", "deviations", "values").mapInArrow(
        partial(_rows, n=n, explained=explained, error=error), SCHEMA)
