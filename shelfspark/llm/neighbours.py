"""Exact top-k search by inner product, term at a time.

For a block of candidates, every term (vector component) has a posting list:
the candidates with a weight there. A query goes through its terms and adds the
weighted postings to a dense array of scores, from which the k best are
selected; the blocks' best are merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Queries held in memory at once; more are searched in several passes over the candidates.
_QUERIES = 8192
# Candidates, and queries, whose scores are accumulated at once.
_BLOCK, _TOGETHER = 2048, 64


def usable(vector: Column) -> Column:
    """Whether neither the vector nor any of its components is null or non-finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~bad


def top_k(candidates: DataFrame, queries: DataFrame, k: int, id_col: str, weights_col: str) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, the candidate's id, ``score``.

    Weights are arrays of integers; a missing or zero weight adds nothing. A
    candidate with the query's own id is left out, ties go to the smaller id, and
    a query with fewer candidates gets them all. Equal rows are candidates each.
    """
    def read(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(weights_col).cast("array<long>").alias("weights"))

    passes = -(-queries.count() // _QUERIES) or 1
    deal = F.pmod(F.xxhash64("id"), F.lit(passes))
    found = None
    for i in range(passes):
        some = candidates.sparkSession.sparkContext.broadcast(_matrix(read(queries).where(deal == i).toArrow()))
        best = read(candidates).mapInArrow(_search(some, k), "query_id long, id long, score long")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a dense matrix of weights, in order of id; shorter vectors end in zeros."""
    ids = np.asarray(rows.column(0).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(0).to_numpy(), np.int64)
    vectors = rows.column(1).to_pylist()
    out = np.zeros((len(ids), max(map(len, vectors), default=0)), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def _postings(weights: np.ndarray) -> tuple[slice | np.ndarray, np.ndarray]:
    """Where a term has weights, and these; all rows where few are zero."""
    at = np.flatnonzero(weights)
    return (slice(None), weights) if 2 * len(at) > len(weights) else (at, weights[at])


def _search(queries, k: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_weights = queries.value
        terms = query_weights.shape[1]
        best: list[list] = [[] for _ in query_ids]
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                ids, weights = _matrix(batch.slice(start, _BLOCK))
                # 32 bits are faster, where no sum can leave them.
                small = np.abs(query_weights).max(initial=0) * float(np.abs(weights).max(initial=0)) * terms < 1 << 31
                kind = np.int32 if small else np.int64
                postings = [_postings(w) for w in np.ascontiguousarray(weights.T[:terms], kind)]
                for q in range(0, len(query_ids), _TOGETHER):
                    scores = _accumulate(query_weights[q : q + _TOGETHER].astype(kind), postings, len(ids))
                    for i, row in enumerate(scores, q):
                        best[i] = _best(best[i] + _select(row, ids, query_ids[i], k), k)
        rows = [(int(q), i, -s) for q, found in zip(query_ids, best) for s, i in found]
        for i in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows[i : i + 10_000])], names=["query_id", "id", "score"])

    return task


def _accumulate(queries: np.ndarray, postings: list, n: int) -> np.ndarray:
    scores = np.zeros((len(queries), n), queries.dtype)
    for weights, (at, posted) in zip(queries.T, postings):
        rows, own = _postings(weights)
        if isinstance(rows, slice) or isinstance(at, slice):
            scores[rows, at] += np.multiply.outer(own, posted)
        else:
            scores[np.ix_(rows, at)] += np.multiply.outer(own, posted)
    return scores


def _select(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best as (negated score, id)."""
    if (same := ids == own).any():
        scores, ids = scores[~same], ids[~same]
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
        scores, ids = scores[at], ids[at]
    return _best(list(zip((-scores).tolist(), ids.tolist())), k)


def _best(found: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    return sorted(found)[:k]
