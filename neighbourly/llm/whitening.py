"""Whitened embeddings from a pivoted Cholesky factor and Jacobi rotations.

Tasks add up products of whole numbers, centred before they are multiplied,
so the scatter matrix is exact and the same for every partitioning (up to
sums of 2^53; beyond, as exact as doubles are). Only that matrix, as wide as
an embedding, comes to the driver. Its pivoted Cholesky factor L has L L' = V,
and one-sided Jacobi rotations make the columns of L orthogonal without ever
going back to V: their squared lengths are then the eigenvalues and their
directions the components, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.sources.tables import read_table

#: An entry c becomes the whole number floor(STEPS * c) + ORIGIN.
STEPS = 64
ORIGIN = 1_000_000
#: Larger entries have no whole number that fits a long.
LARGEST = 2.0**56
COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the vector of every row whose vector has finite entries
    only, as whole numbers without their common origin."""
    entries = F.col("embedding").cast("array<double>")
    fits = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return embeddings.select(F.col("vec_id").cast("long"), entries.alias("embedding")).where(
        (F.size("embedding") > 0) & fits
    ).withColumn("embedding", F.transform("embedding", lambda c: F.floor(c * STEPS)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1)


def _products(vectors: DataFrame, points: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A'A over all rows of A = (1, points(vector)): the number of rows, their
    sums and their products. Every task sends one matrix, which tasks add up
    row by row."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                a = points(_matrix(batch))
                a = np.column_stack([np.ones(len(a)), a])
                total = total + a.T @ a
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        sums = np.sum(lines.column("sums").to_pylist(), axis=0)
        return pa.table({"line": lines.column("line")[:1], "sums": pa.array([sums])})

    schema = "line int, sums array<double>"
    lines = vectors.mapInArrow(multiply, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([line.sums for line in sorted(lines, key=lambda line: line.line)])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L' = ``matrix`` (symmetric, no negative eigenvalue) and as many
    columns as its rank; triangular when rows are put in pivot order."""
    left = np.diag(matrix).copy()
    noise = len(left) * np.finfo(float).eps * left
    columns = np.zeros((len(left), 0))
    while (left > noise).any():
        pivot = int(np.argmax(np.where(left > noise, left, -1.0)))
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0  # rows that were pivots already
        columns = np.column_stack([columns, column])
        left = np.where(left > noise, left - column**2, 0)
        left[pivot] = 0
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, longest first. Each
    step of a sweep turns disjoint pairs at once."""
    a = factor.copy()
    seats = list(range(a.shape[1] + a.shape[1] % 2))
    tolerance = len(a) * np.finfo(float).eps
    turned = True
    while turned:
        turned = False
        for _ in seats[1:]:
            half = len(seats) // 2
            pairs = [(p, q) for p, q in zip(seats[:half], seats[::-1]) if max(p, q) < a.shape[1]]
            p, q = np.array(pairs, int).reshape(-1, 2).T
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > tolerance * np.sqrt(xx * yy)
            if turn.any():
                turned = True
                x, y, p, q = x[:, turn], y[:, turn], p[turn], q[turn]
                slope = (yy - xx)[turn] / (2 * xy[turn])
                tangent = np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                a[:, p], a[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = [seats[0], seats[-1], *seats[1:-1]]
    return a[:, np.argsort(-(a * a).sum(0), kind="stable")]


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """A row for every vector and component, up to ``components`` or the rank.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are finite ones of 2^56 or more. If lengths differ, vectors of
    the commonest length (the longest of equally common ones) are taken.
    Repeated rows count as often as they occur. No usable vector, or only
    equal ones, give no rows. ``deviation`` is null where it exceeds a long.
    """
    vectors = usable_vectors(embeddings)
    nothing = embeddings.sparkSession.createDataFrame([], COLUMNS)
    widths = vectors.groupBy(F.size("embedding").alias("width")).count()
    commonest = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if commonest is None:
        return nothing
    vectors = vectors.where(F.size("embedding") == commonest.width)
    first = _products(vectors, lambda x: x.astype(float))[0]
    n = int(first[0])
    centre = np.round(first[1:] / n).astype(np.int64)
    products = _products(vectors, lambda x: (x - centre).astype(float))
    rest = products[0, 1:].astype(np.int64)  # n times the mean's distance from the centre
    exact = np.vectorize(int, otypes=[object])
    scatter = n * exact(products[1:, 1:]) - np.outer(exact(rest), exact(rest))
    covariance = (scatter / n**2).astype(float)
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    kept = columns.shape[1]
    if kept == 0:
        return nothing
    values = (columns**2).sum(0)
    directions = columns / values  # unit eigenvectors over the root of their eigenvalue
    explained = values / np.trace(covariance)
    project = lambda x: ((x - centre) - rest / n) @ directions
    whitened = _products(vectors, project) / n
    spread = whitened[1:, 1:] - np.outer(whitened[0, 1:], whitened[0, 1:])
    identity_error = float(np.abs(spread - np.eye(kept)).max())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                x, rows = _matrix(part), len(part)
                distance = n * (x - centre) - rest
                fits = (distance.astype(float) ** 2).sum(1) < 2.0**63
                deviation = pa.array((distance**2).sum(1), mask=~fits)
                each = pa.array(np.repeat(np.arange(rows), kept))
                arrays = [
                    part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, n)), deviation.take(each), pa.array(project(x).ravel()),
                    pa.array(np.tile(explained, rows)), pa.array(np.full(rows * kept, identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in COLUMNS.split(", ")])

    return vectors.mapInArrow(describe, COLUMNS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table on its 32 strongest components, each with unit
    variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
