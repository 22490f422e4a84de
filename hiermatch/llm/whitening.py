"""Whitened embeddings, with covariances taken from squares alone.

The variance of the sum of two dimensions is that of each of them plus twice their covariance. So it is
enough to add up squares: of every dimension and of every sum of two. Embeddings are rounded to whole steps
first, which makes all these sums exact in whole numbers, in any order and on any number of machines. Only the
finished covariance matrix, one number for each pair of dimensions, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import new_folder

LIMB = 40
SAFE = 2 ** 62


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _peak(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min())) if values.size else 0


def _shifted(values: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """``values - centre``, in Python's unbounded integers where 64 bits might not do."""
    exact = _peak(values) + _peak(centre) < SAFE
    return values - centre if exact else values.astype(object) - centre


def _exact_sums(df: DataFrame, column: str, dims: int, sums: Callable[[np.ndarray], list[int]]) -> list[int]:
    """Whole-number totals of what ``sums`` gives for the rows of each batch.

    Totals travel in pieces of 40 bits, so that adding them up can't overflow, and only their sums are collected.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            if len(batch):
                found = sums(_matrix(batch.column(0), dims))
                totals = found if totals is None else [a + b for a, b in zip(totals, found)]
        rows = []
        for slot, total in enumerate(totals or []):
            limb = 0
            while abs(total) >> LIMB:
                rows.append((slot, limb, total & (1 << LIMB) - 1))
                total, limb = total >> LIMB, limb + 1
            rows.append((slot, limb, total))
        slots, limbs, parts = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"slot": pa.array(slots, pa.int64()), "limb": pa.array(limbs, pa.int32()),
                               "part": pa.array(parts, pa.int64())})

    pieces = (df.select(column).mapInArrow(partial, "slot bigint, limb int, part bigint")
              .groupBy("slot", "limb").agg(F.sum("part").alias("part")).collect())
    totals = [0] * (1 + max((p.slot for p in pieces), default=-1))
    for p in pieces:
        totals[p.slot] += p.part << LIMB * p.limb
    return totals


def _column_sums(values: np.ndarray) -> list[int]:
    exact = values if _peak(values) * len(values) < SAFE else values.astype(object)
    return [len(values), *map(int, exact.sum(axis=0))]


def _square_sums(centre: np.ndarray) -> Callable[[np.ndarray], list[int]]:
    """For every dimension i: the sum of its squares, then those of the sums of i and each later dimension."""
    def sums(values: np.ndarray) -> list[int]:
        own = _shifted(values, centre)
        if 4 * _peak(own) ** 2 * len(own) >= SAFE:
            own = own.astype(object)
        found = []
        for i in range(own.shape[1]):
            both = own[:, i:] + own[:, i:i + 1]
            both[:, 0] = own[:, i]
            found += map(int, (both * both).sum(axis=0))
        return found

    return sums


def _covariance(squares: list[int], rest: list[int], n: int, dims: int) -> np.ndarray:
    """Covariances from sums of squares around whole numbers that miss the means by ``rest / n``."""
    rows, columns = np.triu_indices(dims)
    # n^2 times the squares around the means themselves
    around = {(i, j): n * total - (rest[i] + (rest[j] if i != j else 0)) ** 2
              for i, j, total in zip(rows.tolist(), columns.tolist(), squares)}
    found = np.zeros((dims, dims))
    for (i, j), both in around.items():
        twice = both - around[i, i] - around[j, j] if i != j else 2 * both
        found[i, j] = found[j, i] = twice / (2 * n * n)
    return found


def whitened_embeddings(vectors: DataFrame, components: int = 4, id_col: str = "vec_id",
                        vector_col: str = "embedding", steps: int = 256) -> DataFrame:
    """One row per usable vector: ``<id_col>, n, deviation, whitened, explained, identity_error``.

    Entries are rounded down to whole multiples of ``1 / steps``. Mean and covariance come from each distinct
    rounded vector once (``n`` of them), so copies carry no extra weight. ``whitened`` holds the first
    ``components`` principal components, each with variance 1; ``explained`` the share of the total variance
    each had; ``deviation`` the sum of ``(n * x - total)^2`` over the dimensions, exactly (null from 10^38 on).
    ``identity_error`` is measured over the whitened vectors: the largest distance of their covariance from
    the identity matrix.

    Vectors that are null or hold null or non-finite entries are left out, and so are those whose length isn't
    the most frequent one. A component without any variance is null in ``whitened``. Rows with the same id stay
    separate rows; without usable vectors there are no rows.
    """
    spark = vectors.sparkSession
    entry = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & ~F.exists("vector", entry))
            .select("id", F.transform("vector", lambda c: F.floor(c * steps)).alias("x")))
    folder = new_folder(spark, "distinct-embeddings")
    rows.select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    length = fit.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = length.dims if length else 0
    id_type = rows.schema["id"].dataType.simpleString()
    out = f"id {id_type}, deviation decimal(38,0), whitened array<double>"
    if not dims:
        return (spark.createDataFrame([], out).select(
            F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n"), "deviation", "whitened",
            F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error")))
    fit, rows = fit.where(F.size("x") == dims), rows.where(F.size("x") == dims)

    n, *totals = _exact_sums(fit, "x", dims, _column_sums)
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    rest = [t - n * int(c) for t, c in zip(totals, centre)]
    covariance = _covariance(_exact_sums(fit, "x", dims, _square_sums(centre)), rest, n, dims)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    varied = values > trace * dims * np.finfo(float).eps
    scaled = axes / np.sqrt(np.where(varied, values, np.nan))
    offset = np.array([r / n for r in rest])

    def project(x: np.ndarray) -> np.ndarray:
        return (_shifted(x, centre).astype(float) - offset) @ scaled

    def deviations(x: np.ndarray) -> pa.Array:
        own = _shifted(x, centre)
        if dims * (_peak(own) + 1) ** 2 * (n + 1) >= SAFE:
            own = own.astype(object)
        square, mixed = (own * own).sum(axis=1), (own * np.array(rest, own.dtype)).sum(axis=1)
        found = square.astype(object) * n * n - mixed.astype(object) * 2 * n + sum(r * r for r in rest)
        return pa.array([Decimal(int(d)) if d < 10 ** 38 else None for d in found], pa.decimal128(38, 0))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            white = project(x)
            ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            flat = pa.array(white.ravel(), pa.float64(), from_pandas=True)
            yield pa.record_batch({"id": batch.column("id"), "deviation": deviations(x),
                                   "whitened": pa.ListArray.from_arrays(ends, flat)})

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            white = project(_matrix(batch.column("x"), dims))
            total += white.T @ white
        yield pa.record_batch({"slot": pa.array(range(total.size), pa.int32()), "part": pa.array(total.ravel())})

    measured = np.full(len(values) ** 2, np.nan)
    for row in fit.mapInArrow(products, "slot int, part double").groupBy("slot").agg(F.sum("part").alias("part")).collect():
        measured[row.slot] = row.part / n
    distance = np.abs(measured.reshape(len(values), -1) - np.eye(len(values)))[np.ix_(varied, varied)]
    return rows.mapInArrow(whiten, out).select(
        F.col("id").alias(id_col), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(v / trace) if trace else 0.0) for v in values]).alias("explained"),
        F.lit(float(distance.max(initial=0.0))).alias("identity_error"))
