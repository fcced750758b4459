"""Whitened embeddings, with every covariance recovered from variances.

Entries are rounded down to a grid of whole numbers, so that all sums are exact at
any size. One pass adds up each dimension. The next adds up the squares of the
centred values of each dimension and of each sum of two dimensions. As

    variance(a + b) = variance(a) + variance(b) + 2 covariance(a, b),

differences of these variances give the whole covariance matrix. Only sums, as many
as pairs of dimensions, reach the driver, where the matrix is decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of the grid for one unit, the largest whole number on it, and vectors taken at a time.
GRID, LARGEST, BLOCK = 64, 2**40, 2048
#: Components whose variance is below this share of the first one's are noise of a degenerate table.
LEAST = 1e-10


def on_grid(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``length`` finite entries, and these on the grid, one in a row."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False)
    values = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    finite = np.isfinite(values).all(1)
    used = fits.to_numpy(zero_copy_only=False).copy()
    used[used] = finite
    return used, np.clip(np.floor(values[finite] * GRID), -LARGEST, LARGEST).astype(np.int64)


def roomy(values: np.ndarray, bound: int) -> np.ndarray:
    """``values`` in a type whose sums of squares stay exact if no value to be squared exceeds ``bound``."""
    return values if bound**2 * max(BLOCK, values.shape[1]) < 2**62 else values.astype(object)


def summed(vectors: DataFrame, length: int, of: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> list:
    """The sum of ``of(block)`` over all blocks of vectors, entry by entry: first within each task, then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = on_grid(batch.column(0), length)[1]
            for at in range(0, len(rows), BLOCK):
                part = of(rows[at : at + BLOCK])
                part = part if pa.types.is_floating(kind) else part.astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), kind)], ["at", "total"])

    name = "double" if pa.types.is_floating(kind) else "decimal(38,0)"
    found = vectors.mapInArrow(add, f"at int, total {name}").groupBy("at").agg(F.sum("total").cast(name).alias("total"))
    return [row["total"] if name == "double" else int(row["total"]) for row in found.orderBy("at").collect()]


def covariance(vectors: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """How many vectors there are, their sum in each dimension, and their covariance matrix (divisor: their number)."""
    exact = pa.decimal128(38, 0)
    count, *sums = summed(vectors, length, lambda rows: np.append(len(rows), rows.sum(0)), exact) or [0]
    if not count:
        return 0, [], np.zeros((0, 0))
    middle = np.array([(2 * s + count) // (2 * count) for s in sums])  # the whole number nearest to the mean

    def squares(rows: np.ndarray) -> np.ndarray:
        centred = rows - middle
        centred = roomy(centred, 2 * int(np.abs(centred).max()))
        return np.concatenate([((centred[:, i:] + centred[:, i : i + 1]) ** 2).sum(0) for i in range(length)])

    # What the whole numbers leave of the means, under half a step each, is taken off here, still exactly.
    rest = [s - count * int(m) for s, m in zip(sums, middle, strict=True)]
    pairs = [(int(i), int(j)) for i, j in zip(*np.triu_indices(length), strict=True)]
    spread = {(i, j): count * total - (rest[i] + rest[j]) ** 2 for (i, j), total in zip(pairs, summed(vectors, length, squares, exact), strict=True)}
    matrix = np.empty((length, length))
    for i, j in pairs:  # a dimension added to itself has four times its variance
        matrix[i, j] = matrix[j, i] = (4 * spread[i, j] - spread[i, i] - spread[j, j]) / (8 * count**2)
    return count, sums, matrix


def whitened(vectors: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    ``n`` vectors are fitted and returned: those that aren't null and hold no null
    or non-finite entry. Vectors of another length than most take no part. An entry
    c counts as floor(64 c). Repeated rows count and are returned as often as they
    occur. Components are numbered from 1 by falling variance; those without variance
    are left out, so that equal vectors alone, or an empty table, give no rows.
    ``deviation`` is the exact sum of the squares of n times the entry less the
    dimension's sum; null beyond 38 digits. ``explained`` is the component's share of
    the variance, ``identity_error`` the largest difference between the covariances
    of all whitened vectors and the identity matrix.
    """
    spark = vectors.sparkSession
    column = vectors.select(F.col(vector).alias("vector"))
    lengths = column.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else 1
    count, sums, matrix = covariance(column, length)
    variances, directions = np.linalg.eigh(matrix) if count else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST * variances.max()]
    kind = vectors.select(key).schema[0].dataType.simpleString()
    if not order:
        return spark.createDataFrame([], f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    scaled = directions[:, order] / np.sqrt(variances[order])
    whole = np.array([s // count for s in sums])
    part = np.array([s % count / count for s in sums])

    def project(rows: np.ndarray) -> np.ndarray:
        return ((rows - whole).astype(np.float64) - part) @ scaled

    def products(rows: np.ndarray) -> np.ndarray:
        seen = project(rows)
        return np.concatenate([seen.sum(0), (seen.T @ seen).ravel()])

    found = np.array(summed(column, length, products, pa.float64())) / count
    means, seen = found[: len(order)], found[len(order) :].reshape(len(order), -1)
    error = float(np.abs(seen - np.outer(means, means) - np.eye(len(order))).max())

    def deviations(rows: np.ndarray) -> pa.Array:
        wide = roomy(rows, count * int(np.abs(rows).max()) + max(map(abs, sums)))
        apart = ((count * wide - np.array(sums, wide.dtype)) ** 2).sum(1)
        return pa.array([x if x < 10**38 else None for x in apart.tolist()], pa.decimal128(38, 0))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used, rows = on_grid(batch.column(1), length)
            kept = batch.column(0).filter(pa.array(used))
            for at in range(0, len(rows), BLOCK):
                block = rows[at : at + BLOCK]
                values = project(block)
                offsets = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(order))
                yield pa.RecordBatch.from_arrays([kept.slice(at, BLOCK), deviations(block), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["key", "deviation", "values"])

    each = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(rows_of, f"key {kind}, deviation decimal(38,0), values array<double>")
    share = F.array(*(F.lit(float(variances[i] / np.trace(matrix))) for i in order))
    return each.select("key", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened", share[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")
    )
