"""Embedding whitening: uncorrelated components of variance one.

The centred vectors form a distributed matrix of row blocks (Spark MLlib's
``BlockMatrix``). Its transpose times itself is the scatter matrix, whose
eigenvectors are found locally, since its size depends on the dimensions only.
A second multiplication, by the whitening matrix, projects all rows.

Vectors are whole numbers (``fixed_point``), so their sums are exact and the same
however the rows are spread. Ids ride along in columns of their own, which the
whitening matrix passes through; no join is needed to tell whose row is whose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns behind the vector: a mark (1 row with id, 2 without, 0 padding), then id and deviation as two halves each.
CARRIED = 5
HALF = 1 << 32


@dataclass(frozen=True)
class Whitening:
    """``rows`` holds (vec_id, deviation, whitened) for every vector; ``whitened[i]``
    belongs to ``eigenvalues[i]`` and ``explained[i]``, its share of the variance."""

    rows: DataFrame
    n: int
    eigenvalues: list[float]
    explained: list[float]
    identity_error: float


def fixed_point(vector: Column, per_unit: int = 64) -> Column:
    """Entries as whole multiples of 1 / ``per_unit``, rounded down; NULL if the
    vector is NULL or any entry is NULL or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(entries, lambda c: F.floor(c * per_unit).cast("long")))


def _centred(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows of a batch (vec_id, x) as matrix rows: centred entries, then the carried columns."""
    offset = n * batch["x"].flatten().to_numpy().reshape(-1, len(sums)) - sums
    square = np.where((offset.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**20, (offset * offset).sum(1), -1)
    ids = batch["vec_id"].fill_null(0).to_numpy()
    mark = np.where(batch["vec_id"].is_null().to_numpy(zero_copy_only=False), 2, 1)
    return np.column_stack([offset / n, mark, ids // HALF, ids % HALF, square // HALF, square % HALF])


def _row_blocks(n: int, sums: np.ndarray, height: int):
    """A function that packs batches of rows into blocks of ``height`` rows, the last one padded."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.empty((0, len(sums) + CARRIED))
        for batch in batches:
            waiting = np.concatenate([waiting, _centred(batch, n, sums)])
            while len(waiting) >= height:
                yield pa.record_batch({"cells": [waiting[:height].tobytes("F")]})
                waiting = waiting[height:]
        if len(waiting):
            padded = np.pad(waiting, ((0, height - len(waiting)), (0, 0)))
            yield pa.record_batch({"cells": [padded.tobytes("F")]})

    return blocks


def _scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transposed matrix times itself. The rows are summed in ``splits`` tasks
    first; Python's ``multiply`` has no argument for that and would use one task."""
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _read_block(block: tuple) -> list[tuple]:
    """Projected rows (vec_id, deviation, whitened) of one block, without the padding."""
    cells = block[1].toArray()
    mark, id_high, id_low, high, low = cells[:, -CARRIED:].astype(np.int64).T
    ids, deviation = id_high * HALF + id_low, high * HALF + low
    return [(int(ids[i]) if mark[i] == 1 else None, int(deviation[i]) if deviation[i] >= 0 else None, cells[i, :-CARRIED].tolist()) for i in np.flatnonzero(mark)]


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two components, then of each component, over a task's rows."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = batch["whitened"].flatten().to_numpy().reshape(batch.num_rows, -1)
            total = total + np.append(rows.T @ rows, rows.sum(0))
    if np.ndim(total):
        yield pa.record_batch({"sums": pa.array([total.tolist()], pa.list_(pa.float64()))})


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 32) -> Whitening:
    """Project vectors of whole numbers on their strongest components.

    Components are the unit eigenvectors of the covariance (divisor n), by falling
    eigenvalue, up to ``components``; those without variance are left out. Each is
    scaled to variance one. Ids are longs. ``deviation`` is the sum over dimensions
    of (n * x - sum)^2, a squared distance from the mean; NULL if beyond a long.

    Vectors that are NULL or hold a NULL are left out, and so are those of another
    length than most. Repeated rows count each time. Without vectors, or if all are
    equal, ``rows`` is empty. ``identity_error`` is the largest difference between
    the covariance of the whitened rows and the identity.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where(F.forall("x", lambda c: c.isNotNull()))
    found = rows.select(F.size("x").alias("length"), F.posexplode("x")).groupBy("length", "pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).collect()
    n, width = max(((r.n, r.length) for r in found), default=(0, 0))
    schema = "vec_id long, deviation long, whitened array<double>"
    nothing = Whitening(spark.createDataFrame([], schema), n, [], [], 0.0)
    if not n:
        return nothing
    sums = np.array([r.sum for r in sorted((r for r in found if r.length == width), key=lambda r: r.pos)])

    # Spark's driver plans by block, so blocks grow with the number of rows.
    height = min(max(256, n >> 12), 1 << 16)
    packed = rows.where(F.size("x") == width).mapInArrow(_row_blocks(n, sums, height), "cells binary")
    columns = width + CARRIED
    blocks = packed.rdd.zipWithIndex().map(lambda r: ((r[1], 0), DenseMatrix(height, columns, np.frombuffer(r[0].cells))))
    matrix = BlockMatrix(blocks, height, columns).persist(StorageLevel.MEMORY_AND_DISK)
    splits = min(matrix.numRowBlocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    values, axes = np.linalg.eigh(_scatter(matrix, splits)[:width, :width] / n)
    values, axes = values[::-1], axes[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * width * np.finfo(float).eps).sum())
    if not kept:
        return nothing

    weights = np.zeros((columns, kept + CARRIED))
    weights[:width, :kept] = axes[:, :kept] / np.sqrt(values[:kept])
    weights[width:, kept:] = np.eye(CARRIED)
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(*weights.shape, weights.ravel("F")))], 1), columns, kept + CARRIED)
    projected = spark.createDataFrame(matrix.multiply(whitening).blocks.flatMap(_read_block), schema)

    totals = projected.mapInArrow(_moments, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    moments = np.array([r["sum"] for r in totals]) / n
    mean = moments[-kept:]
    covariance = moments[:-kept].reshape(kept, kept) - np.outer(mean, mean)
    explained = values[:kept] / values.clip(0).sum()
    return Whitening(projected, n, values[:kept].tolist(), explained.tolist(), float(np.abs(covariance - np.eye(kept)).max()))
