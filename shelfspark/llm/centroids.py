"""Clusters of integer vectors around centroids, with distances updated by increments.

The table keeps every vector's inner product with every centroid. When centroids
move, only their changed components enter: the products grow by the change times
the vector's component. The squared distance follows from the products and the
squares, all in integers, so that no rounding builds up over the rounds.

Each round writes the table anew and reads the sums of each cluster from it, so a
lost executor costs a part of one round. Only centroids and sums, whose size
does not depend on the number of vectors, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import discard, materialize

# Components up to this size keep all squares and products in 64 bits, for up to 8,192 of them.
_LARGEST = 1 << 24


def cluster(vectors: DataFrame, seeds: Sequence[Sequence[int]], rounds: int, id_col: str, vector_col: str) -> DataFrame:
    """Each vector's id, ``cluster`` (number of its centroid), squared ``distance`` to it, and the ``centroid``.

    Vectors are arrays of integers. ``seeds`` are the first centroids. In each
    round every vector goes to the nearest one (ties: the smaller number) and
    every centroid that has vectors moves to their mean, rounded down.
    Vectors that are null, hold nulls or differ in length from the seeds are
    left out; equal rows count each; a component beyond 2^24 is an error.
    Without seeds there are no clusters and no rows.
    """
    length = len(seeds[0]) if seeds else 0
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where((F.size("vector") == length) & ~F.exists("vector", lambda x: x.isNull()) & F.lit(bool(seeds)))
    # Centroids begin at the origin, where all products are 0, and move to the seeds.
    table = rows.withColumn("products", F.array_repeat(F.lit(0).cast("long"), len(seeds)))
    old, new = np.zeros((len(seeds), length), np.int64), np.array(seeds, np.int64).reshape(len(seeds), length)
    written: list[DataFrame] = []
    for turn in range(rounds + 1):
        table = materialize(table.mapInArrow(_move(old, new), "id long, vector array<long>, products array<long>, cluster int, distance long"))
        discard(*written)
        written = [table]
        old, new = new, _means(table, new) if turn < rounds else new
        if (old == new).all():  # further rounds would change nothing
            break
    found = F.get(F.lit(new.tolist()), "cluster") if seeds else F.lit(None).cast("array<long>")
    return table.select(F.col("id").alias(id_col), "cluster", "distance", found.alias("centroid"))


def _means(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a move to the mean of their vectors, rounded down."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for at, count, *total in table.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[at] = [s // count for s in total]
    return moved


def _move(old: np.ndarray, new: np.ndarray):
    """A task that brings products up to date after centroids moved, and assigns the vectors again."""
    squares = (new * new).sum(axis=1)
    changes = [(at, (b - a)[at]) for a, b in zip(old, new) for at in [np.flatnonzero(a != b)]]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(n, -1)
            if np.abs(vectors).max(initial=0) > _LARGEST:
                raise ValueError(f"a vector has a component beyond {_LARGEST}")
            products = batch.column("products").flatten().to_numpy().reshape(n, -1).copy()
            for i, (at, change) in enumerate(changes):
                if len(at):
                    products[:, i] += vectors[:, at] @ change
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + squares
            nearest = distances.argmin(axis=1)
            ends = pa.array(np.arange(n + 1, dtype=np.int32) * products.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(products.ravel())),
                 pa.array(nearest.astype(np.int32)), pa.array(distances[np.arange(n), nearest])],
                names=["id", "vector", "products", "cluster", "distance"])

    return task
