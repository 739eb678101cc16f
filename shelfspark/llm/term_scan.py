"""Ranked search of all documents for the terms of a set of items, without a document index.

All terms of the items, with a guard at both ends, make one Aho-Corasick
automaton, which is broadcast. One pass of a text through it counts the terms
that the document holds, and its outputs map to the items that use them.

The counts, a small part of the texts' size, are stored. Document frequencies
come from them, and then the scores, of which each task keeps the best for
every item.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.common import materialize, top_k_per_group

# A text's bytes with everything that parts terms as a space, and A-Z as a-z.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Characters of items that one automaton takes; more items are searched in several passes.
_ITEM_CHARS = 4_000_000
# Scores, and additions to them, held at once.
_TOGETHER = 2_000_000
# Stands for a null document id; such documents come first among equals.
_NO_ID = -(1 << 63)


def _plain(text: str | None) -> str:
    """The text's terms parted and enclosed by spaces. Every byte is a character of its own."""
    return f" {(text or '').encode('utf-8', 'surrogatepass').translate(_PLAIN).decode('latin-1')} "


def rank_documents(docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item id, ``rank``, document id, ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with
    A-Z as a-z. A score sums, over the item's terms with repeats, the term's
    rarity times its saturated count, lower in long documents. All of it
    is in integers, so equal scores are equal; they go by the smaller document id.

    Null texts have no terms, and items without terms no rows. Rows of ``items``
    that are equal count once; different texts under one id are ranked apart.
    Equal documents count each. Ids are integers; other columns are ignored.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text != ''").distinct()
    passes = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // _ITEM_CHARS) or 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    found = None
    for i in range(passes):
        some = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).orderBy("id", "text").collect()
        best = _search(spark, texts, some, k).withColumn("pass", F.lit(i))
        found = best if found is None else found.union(best)
    ranked = top_k_per_group(found, ["pass", "item"], [F.desc("score"), F.col("id")], k)
    return ranked.select(F.col("item_id").alias(item_id), "rank", F.nullif("id", F.lit(_NO_ID)).alias(id_col), "score")


def _search(spark, texts: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of every task for each item."""
    users: dict[str, list] = defaultdict(list)  # the items of each term, with its repeats there
    for item, row in enumerate(items):
        for term, times in Counter(_plain(row.text).split()).items():
            users[term].append((item, times))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(users):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    counts = materialize(texts.mapInArrow(_count(spark.sparkContext.broadcast(automaton)), "id long, n long, terms array<int>, times array<int>"))

    size, total = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [floor(1000 * log((2 * size + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(users))]
    lengths = np.array([len(u) for u in users.values()], np.int64)
    uses = np.array([pair for u in users.values() for pair in u], np.int64).reshape(-1, 2)
    known = spark.sparkContext.broadcast((np.array(weights, np.int64), lengths, uses, [r.id for r in items]))
    return counts.where("size(terms) > 0").mapInArrow(_best(known, size, total, k), "item int, item_id long, id long, score long")


def _count(automaton):
    """A task that gives each document's number of terms and how often it holds each of the items'."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = automaton.value.iter if len(automaton.value) else lambda text: ()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids, texts = batch.slice(start, 500).columns
                plain = [_plain(t) for t in texts.to_pylist()]
                held = [Counter([term for _, term in find(t)]) for t in plain]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([len(t.split()) for t in plain], pa.int64()), pa.array([list(h) for h in held], pa.list_(pa.int32())),
                     pa.array([list(h.values()) for h in held], pa.list_(pa.int32()))], names=["id", "n", "terms", "times"])

    return task


def _best(known, size: int, total: int, k: int):
    """A task that scores its documents and gives the ``k`` best for each item."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, lengths, uses, item_ids = known.value
        begin = np.cumsum(lengths) - lengths
        best = np.zeros((3, 0), np.int64)  # item, negated score, document
        least = np.ones(len(item_ids), np.int64)  # scores that would still enter
        for batch in filter(len, batches):
            ids, n = (batch.column(c).to_numpy() for c in ("id", "n"))
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            row = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            short = 100 - 75 + (75 * n * size) // total
            values = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * short[row]))
            work = np.cumsum(np.bincount(row, lengths[terms], len(ids)) + len(item_ids)) // _TOGETHER
            for block in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(work)) + 1):
                at = slice(*np.searchsorted(row, [block[0], block[-1] + 1]))
                scores = np.zeros((len(block), len(item_ids)), np.int64)
                many = lengths[terms[at]]
                use = np.arange(many.sum()) + np.repeat(begin[terms[at]] - (np.cumsum(many) - many), many)
                items, repeats = uses[use].T
                np.add.at(scores, (np.repeat(row[at] - block[0], many), items), np.repeat(values[at], many) * repeats)
                doc, item = np.nonzero(scores >= least)
                best = np.concatenate([best, [item, -scores[doc, item], ids[block][doc]]], axis=1)
                best = best[:, np.lexsort(best[::-1])]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best, rank = best[:, rank < k], rank[rank < k]
                last = best[:, rank == k - 1]
                least[last[0]] = -last[1]
        for start in range(0, best.shape[1], 10_000):
            item, score, doc = best[:, start : start + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(item.astype(np.int32)), pa.array([item_ids[i] for i in item], pa.int64()), pa.array(doc), pa.array(-score)],
                names=["item", "item_id", "id", "score"])

    return task
