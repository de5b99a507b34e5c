"""Whitening of embedding vectors from exact whole-number covariances.

Every entry becomes a whole number. Its bits are laid out in planes: one word holds the same bit
of the same dimension for 64 rows. The product sum of two dimensions is then the number of ones
that two planes share, weighted by the places of their bits, so nothing is ever rounded. Sums and
product sums are centred as whole numbers, and only the finished covariance becomes floating.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.batches import blocks_of, matrix
from adlens.llm.vectors import Shape, shape_of, whole_vectors
from adlens.session import checkpointed

LIMB = 24  # Weighted counts are kept in parts of this many bits, so that none outgrows 64 bits.
WHOLE = T.DecimalType(38, 0)


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Unsigned numbers (rows, dimensions) as words: (dimension, bit, 64 rows each)."""
    bits = (values.T[:, None, :] >> np.arange(planes, dtype=np.uint64)[:, None] & np.uint64(1)).astype(np.uint8)
    packed = np.packbits(bits, axis=-1)
    packed = np.pad(packed, [(0, 0), (0, 0), (0, -packed.shape[-1] % 8)])
    return packed.view(np.uint64)


def product_sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums by (dimension, limb), and product sums by (dimension, dimension, limb) from the diagonal on."""
    dimensions, planes, _ = words.shape
    limbs = -(-2 * planes // LIMB)
    place = np.arange(planes)
    weights = np.zeros((2 * planes, limbs), np.int64)
    weights[np.arange(2 * planes), np.arange(2 * planes) // LIMB] = 1 << np.arange(2 * planes) % LIMB
    sums = np.bitwise_count(words).sum(axis=2, dtype=np.int64) @ weights[place]
    products = np.zeros((dimensions, dimensions, limbs), np.int64)
    for i in range(dimensions):
        for bit in place:
            shared = np.bitwise_count(words[i:] & words[i, bit]).sum(axis=2, dtype=np.int64)
            products[i, i:] += shared @ weights[place + bit]
    return sums, products


def scatter(fit: DataFrame, shape: Shape) -> tuple[int, list[int], list[list[int]]]:
    """Number of rows, sums by dimension and n-fold centred product sums of ``whole``, all exact.

    Tasks send one number per pair of dimensions, so what reaches the driver depends on the length
    of the vectors alone.
    """
    planes = max(1, (shape.high - shape.low).bit_length())
    rows = max(64, (1 << 23) // (shape.length * planes) // 64 * 64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for block in blocks_of(batches, rows):
            values = matrix(block.column("whole")).astype(np.uint64) - np.uint64(shape.low % (1 << 64))
            one, two = product_sums(bit_planes(values, planes))
            count, sums, products = count + len(values), sums + one, products + two
        if count:
            a, b = np.triu_indices(shape.length)
            limbs = products.shape[2]
            limb = np.tile(np.arange(limbs), shape.length + len(a))
            columns = [
                np.r_[np.repeat(np.arange(shape.length), limbs), np.repeat(a, limbs), -1],
                np.r_[np.full(shape.length * limbs, -1), np.repeat(b, limbs), -1],
                np.r_[limb, 0],
                np.r_[sums.ravel(), products[a, b].ravel(), count],
            ]
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["a", "b", "limb", "part"])

    parts = fit.select("whole").mapInArrow(run, "a int, b int, limb int, part bigint")
    total: dict[tuple[int, int], int] = {}
    for r in parts.groupBy("a", "b", "limb").agg(F.sum(F.col("part").cast(WHOLE)).alias("part")).collect():
        total[r.a, r.b] = total.get((r.a, r.b), 0) + (int(r.part) << r.limb * LIMB)
    n, dimensions = total[-1, -1], range(shape.length)
    sums = [total[i, -1] for i in dimensions]
    centred = [[n * total[min(i, j), max(i, j)] - sums[i] * sums[j] for j in dimensions] for i in dimensions]
    return n, [s + n * shape.low for s in sums], centred


class Whitening(NamedTuple):
    """What the fit found: rows, sums, the axes scaled to unit variance, and their shares of it."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def project(self, whole: np.ndarray) -> np.ndarray:
        return (whole - np.array([s / self.n for s in self.sums])) @ self.axes

    def deviations(self, whole: np.ndarray) -> list[int]:
        """The sum over dimensions of (n * x - S)^2 for each row, exactly."""
        largest = max(abs(int(whole.max())), abs(int(whole.min())), 1)
        small = whole.shape[1] * largest * max(largest, *map(abs, self.sums)) < 1 << 62
        whole, sums = (whole, np.array(self.sums)) if small else (whole.astype(object), np.array(self.sums, object))
        own = sum(s * s for s in self.sums)
        squares, crosses = (whole * whole).sum(axis=1).tolist(), (whole @ sums).tolist()
        return [self.n * (self.n * a - 2 * b) + own for a, b in zip(squares, crosses)]


def fit_whitening(fit: DataFrame, shape: Shape, components: int) -> Whitening:
    """The leading eigenvectors of the covariance of ``whole``; one without variance has no axis (NaN)."""
    n, sums, centred = scatter(fit, shape)
    covariance = np.array([[c / n**2 for c in row] for row in centred])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = sum(centred[i][i] for i in range(shape.length)) / n**2
    flat = values <= trace * shape.length * np.finfo(float).eps
    axes = vectors / np.sqrt(np.where(flat, np.nan, values))
    return Whitening(n, sums, axes, [0.0 if none else float(v / trace) for v, none in zip(values, flat)])


def whiten(
    rows: DataFrame, components: int = 4, factor: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Projects vectors on their main axes, each scaled to unit variance.

    Entries count as ``floor(factor * entry)``, and the axes are fitted on every distinct vector
    once. Returns one row per vector with ``id_column``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the sum over dimensions of the squares of n
    times the entry less the sum, exact), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of the fitted vectors is from the
    identity after whitening).

    Left out are vectors that are NULL or empty, that hold a NULL or non-finite entry, or whose
    length is not the usual one. Without variance along a component ``whitened`` is NULL. Repeated
    rows come back one for one; other columns are not read; an empty table gives no rows.
    """
    spark, kind = rows.sparkSession, rows.schema[id_column].dataType
    schema = T.StructType([
        T.StructField("id", kind), T.StructField("deviation", WHOLE), T.StructField("whitened", T.ArrayType(T.DoubleType())),
    ])
    whole = whole_vectors(rows.select(rows[id_column].alias("id"), rows[vector_column].alias("vector")), "vector", factor).drop("vector")
    fit = checkpointed(whole.select("whole").distinct(), "distinct-vectors")
    shape = shape_of(fit)
    if shape is None:
        model = identity_error = None
        placed = spark.createDataFrame([], schema)
    else:
        usual = F.size("whole") == shape.length
        model = fit_whitening(fit.where(usual), shape, components)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks_of(batches, 10_000):
                own = matrix(block.column("whole"))
                found = model.project(own)
                ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id").combine_chunks(),
                        pa.array(model.deviations(own), pa.decimal128(38, 0)),
                        pa.ListArray.from_arrays(ends, pa.array(found.ravel(), from_pandas=True)),
                    ],
                    names=["id", "deviation", "whitened"],
                )

        fitted = fit.where(usual).select(F.lit(None).cast(kind).alias("id"), "whole").mapInArrow(run, schema)
        axes = [F.element_at("whitened", i + 1) for i in range(len(model.explained)) if model.explained[i]]
        entries = [F.abs(F.covar_pop(a, b) - int(a is b)) for a in axes for b in axes]
        identity_error = fitted.agg(F.greatest(*entries, F.lit(0.0))).first()[0] if axes else None
        placed = whole.where(usual).mapInArrow(run, schema)
    shares = F.array(*(F.lit(e) for e in (model.explained if model else [])))
    out = placed.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return out.select(
        F.col("id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        F.lit(model and model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(identity_error).cast("double").alias("identity_error"),
    )
