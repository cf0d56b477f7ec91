"""Whitening of embedding vectors: equal vectors are fitted and whitened once and joined back to their rows.

Vectors are compared on a grid of 1/GRID, as whole numbers.  The covariance is a weighted product of
centred vectors, summed over Spark's partitions; only its matrix, whose size is the dimension squared,
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import join_kinds, read_table, written

GRID = 64                # steps in which entries are told apart
ZERO = 1_000_000         # added to the grid numbers, so that usual entries are positive
COMPONENTS = 32


class Whitening(NamedTuple):
    """What a fit gives; `axes` has one component a column, scaled so that it has the variance 1."""
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def document_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every component of every whitened vector of the table."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")


def whiten(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """One row per input row and component: the key, component (from 1, by falling variance), n, deviation, whitened,
    explained and identity_error.

    With `weigh_copies` each different vector counts as often as it occurs, else once; n is the sum of these weights.
    deviation is the exact sum of squares of n * vector - sums, null if a long can't hold it.  identity_error tells
    how far the covariance of the whitened vectors is from the identity, at most.  Rows without a vector, and those
    with null or non-finite entries, are left out, as are vectors of another length than most have (the longer ones
    of two equally frequent lengths stay).  Components without variance are left out too, so there is no row if all
    vectors are equal.  Repeated rows and keys stay as they are; other columns are ignored.
    """
    on_grid = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).mapInArrow(
        _on_grid, f"key {rows.schema[key].dataType.simpleString()}, x binary")
    kinds = written(on_grid.groupBy("x").agg(F.count("*").alias("copies")).select(F.md5("x").alias("kind"), "x", "copies"), "vectors")
    lengths = kinds.groupBy(F.length("x").alias("length")).agg(F.sum("copies").alias("copies"))
    most = lengths.orderBy(F.desc("copies"), F.desc("length")).first()
    kinds = kinds.where(F.length("x") == (most.length if most else 0))
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    fit = fitted(kinds.select("x", weight.alias("weight")), most.length // 8 if most else 0, components)
    white = written(kinds.select("kind", "copies", weight.alias("weight"), "x").mapInArrow(
        _whitened(fit), "kind string, copies long, weight long, deviation long, white array<double>"), "whitened")
    error = identity_error(white, fit)
    share = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    ids = on_grid.select("key", F.md5("x").alias("kind"))
    return (join_kinds(ids, white, ["kind"], "copies", most.copies if most else 0)
            .select("key", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def fitted(kinds: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """The components of `kinds` (x, weight), all vectors of one length."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, dtype=np.int64)
        for x, weight in _vectors(batches):
            total += np.append(weight @ x, weight.sum())
        yield pa.record_batch({"place": pa.array(np.arange(length + 1, dtype=np.int32)), "value": total})

    sums = np.zeros(length + 1, dtype=np.int64)
    for place, value in kinds.mapInArrow(add_up, "place int, value long").groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    n, sums = int(sums[-1]), sums[:-1]
    if not n or not length:
        return Whitening(n, sums, np.zeros((length, 0)), np.zeros(0))
    covariance = _products(kinds, length, lambda x: (x * n - sums) / n) / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = np.flatnonzero(values > values[0] * length * np.finfo(float).eps)[:components] if values[0] > 0 else []
    return Whitening(n, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def identity_error(white: DataFrame, fit: Whitening) -> float:
    """The largest entry, by absolute value, of the covariance of the whitened vectors minus the identity."""
    size = fit.axes.shape[1]
    if not size:
        return 0.0
    rows = white.select("white", "weight")
    means = np.zeros(size)
    for place, value in (rows.select(F.posexplode("white").alias("place", "value"), "weight")
                         .groupBy("place").agg(F.sum(F.col("value") * F.col("weight"))).collect()):
        means[place] = value / fit.n
    return float(np.abs(_products(rows, size, lambda x: x - means) / fit.n - np.eye(size)).max())


def _products(rows: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weighted sum of products of all entries of the centred vectors, as a matrix."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x, weight in _vectors(batches):
            x = centred(x)
            total += (x * weight[:, None]).T @ x
        yield pa.record_batch({"place": pa.array(np.arange(size * size)), "value": total.ravel()})

    out = np.zeros(size * size)
    for place, value in rows.mapInArrow(multiply, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out.reshape(size, size)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors, one a row, and weights of each batch; a vector is a list or the bytes of whole numbers."""
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0)
            flat = x.flatten().to_numpy() if pa.types.is_list(x.type) else np.frombuffer(b"".join(x.to_pylist()), dtype=np.int64)
            yield flat.reshape(batch.num_rows, -1), batch.column(1).to_numpy()


def _on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        values = lists.flatten()
        finite = np.isfinite(values.to_numpy(zero_copy_only=False))  # a null is NaN here
        lengths = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else np.array([len(v) if v is not None else 0 for v in lists.to_pylist()])
        ends = np.cumsum(lengths)
        bad = np.concatenate([[0], np.cumsum(~finite)])
        sound = np.flatnonzero((bad[ends] == bad[ends - lengths]) & lists.is_valid().to_numpy(zero_copy_only=False) & (lengths > 0))
        steps = np.floor(np.where(finite, values.to_numpy(zero_copy_only=False), 0.0) * GRID)
        x = np.clip(steps, -2.0 ** 62, 2.0 ** 62).astype(np.int64) + ZERO
        data = [x[ends[i] - lengths[i]:ends[i]].tobytes() for i in sound]
        yield pa.record_batch({"key": batch.column(0).take(pa.array(sound)), "x": pa.array(data, pa.binary())})


def _whitened(fit: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whiten_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = np.frombuffer(b"".join(batch.column("x").to_pylist()), dtype=np.int64).reshape(batch.num_rows, -1) * fit.n - fit.sums
            # Whole numbers wrap around, so the sum is exact whenever it fits; the second, rounded one tells if it does.
            squares, rounded = (away * away).sum(axis=1), (away.astype(float) ** 2).sum(axis=1)
            white = (away / fit.n) @ fit.axes
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * white.shape[1]
            yield pa.record_batch({
                "kind": batch.column("kind"), "copies": batch.column("copies"), "weight": batch.column("weight"),
                "deviation": pa.array(squares, mask=rounded > 9.22e18),
                "white": pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))})
    return whiten_each
