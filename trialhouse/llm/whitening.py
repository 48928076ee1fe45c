"""Whitening of quantised vectors, with equal vectors handled once.

Vectors stored as whole numbers repeat often.  Equal ones are grouped, and the group's
size is its weight in the mean and in the covariance, so a vector that a third of all
rows share costs one row of work.  Each task multiplies its centred vectors into one
small matrix; only the sums of these matrices reach the driver, whose size depends on
the vectors' length alone.  Each distinct vector is projected once and joined back to
its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialhouse.llm.graph import saved

COMPONENTS = 32


def filled(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A list column as rows of one length, filled up with zeros."""
    size = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), kind)
    rows[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return rows


def totals(classes: DataFrame, width: int) -> np.ndarray:
    """The weighted sum of each dimension, exactly."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += batch.column("weight").to_numpy() @ filled(batch.column("x"), width, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["dimension", "total"])

    rows = classes.select("weight", "x").mapInArrow(add, "dimension long, total long").groupBy("dimension").agg(F.sum("total")).collect()
    return np.array([total for _, total in sorted(rows)], np.int64)


def products(rows: DataFrame, column: str, width: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The weighted sum of each centred vector's products with itself: one matrix."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = centred(batch.column(column))
            total += values.T @ (values * batch.column("weight").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column("row").to_pylist(), filled(batch.column("sums"), width, float)):
                total[row] = total.get(row, 0) + sums
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["row", "sums"])

    schema = "row long, sums array<double>"
    whole = rows.select("weight", column).mapInArrow(multiply, schema).repartition("row").mapInArrow(add, schema).collect()
    return np.array([sums for _, sums in sorted(whole)])


def squares(centred: np.ndarray) -> list[Decimal]:
    """Each row's sum of squares, exactly."""
    if np.abs(centred).max(initial=0) >= 2 ** 31 / max(1, centred.shape[1]) ** 0.5:
        centred = centred.astype(object)  # Python's whole numbers have no largest one
    return [Decimal(int(s)) for s in (centred * centred).sum(axis=1)]


def whitened(vectors: DataFrame, most: int = COMPONENTS, repeats: bool = True) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of each row of ``vectors`` (``vec_id``, ``x``: whole numbers).

    ``whitened`` holds the vector's coordinates on up to ``most`` principal components,
    each with mean 0 and variance 1 over the fitted vectors; ``explained`` is each
    component's share of the variance.  All ``n`` vectors are fitted, or each distinct one once if
    ``repeats`` is false.  ``deviation`` is the squared distance of ``n * x`` from the sum
    of all, exactly, and null beyond 38 digits.  ``identity_error`` is the largest entry of the whitened
    vectors' covariance less the identity.

    Rows whose vector is null or holds a null are left out.  A shorter vector is read as
    filled up with zeros.  Components without variance are left out, so equal vectors
    have none, and their error is 0.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<bigint>").alias("x")).where("x IS NOT NULL AND forall(x, e -> e IS NOT NULL)")
    classes = saved(usable.groupBy("x").agg((F.count("*") if repeats else F.lit(1).cast("long")).alias("weight")))
    n, width = classes.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    total = totals(classes, width)

    def distance(column: pa.Array) -> np.ndarray:
        return n * filled(column, width, np.int64) - total

    value, direction = np.linalg.eigh(products(classes, "x", width, lambda column: distance(column) / n) / n) if n and width else (np.zeros(0), np.zeros((0, 0)))
    top = [k for k in np.argsort(-value) if value[k] > value.max() * width * 1e-15][:most]
    scale, explained = direction[:, top] / np.sqrt(value[top]), (value[top] / max(value.sum(), 1e-300)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = distance(batch.column("x"))
            deviation = [d if d < 10 ** 38 else None for d in squares(centred)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(centred / n @ scale), pa.list_(pa.float64()))],
                                             ["k1", "k2", "weight", "deviation", "whitened"])

    keys = [F.xxhash64(F.lit(k), "x").alias(f"k{k}") for k in (1, 2)]
    white = saved(classes.select(*keys, "weight", "x").mapInArrow(project, "k1 long, k2 long, weight long, deviation decimal(38, 0), whitened array<double>"))
    error = float(np.abs(products(white, "whitened", len(top), lambda column: filled(column, len(top), float)) / n - np.eye(len(top))).max()) if top else 0.0
    return (usable.select("vec_id", *keys).join(white, ["k1", "k2"])
            .select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error")))
