"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot i goes to the source in
whose share of the interval [0, 1) the i-th golden-ratio point falls, so any
stretch of the mix holds the sources in nearly their target shares. A source's
documents, shuffled and joined end to end, are cut into blocks of the same
size; its n-th slot takes its n-th block, starting over when the text runs out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import materialize
from .running import running_total

GOLDEN = 0.6180339887498949
# No document is used more often than this.
MOST_PASSES = 3
# A block is at most a few documents, and small beside the smallest target.
_BLOCK_WORDS, _BLOCKS_PER_TARGET = 2048, 256
_SLOTS_PER_BUCKET = 8192


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order (null last) weigh 1, 2, 3, 1, 2, 3, ... and share
    the words of all sources. A source gives at most MOST_PASSES times its size;
    what is left over is shared by the others in proportion to their weights.
    One row per source passes through one task.
    """
    every, by_room = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("room", "source_no")
    named = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("source_no", F.row_number().over(named) - 1)
    per = per.withColumn("weight", F.col("source_no") % 3 + 1).withColumn("most", MOST_PASSES * F.col("source_size"))
    per = per.withColumn("room", F.col("most") / F.col("weight"))
    # If the sources with least room per weight are full, the others share what is left at this
    # many words per weight. The right number of full sources gives the highest such level.
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    per = per.withColumn("level", (F.sum("source_size").over(every) - full) / open_weight)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(every))
    return per.select("source", "source_no", "source_size", target.alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it draws on.

    The mix has a row for each part of a document in a slot: ``slot``,
    ``doc_id``, ``version``, ``source_no``, ``first`` (the part's first word in the document,
    from 0) and ``words``; the slots in order are the training order. The
    documents have ``doc_id``, ``version`` (a hash of the text), ``size`` in words,
    ``source_no``, ``source_size`` and ``target``. A document without words takes no part
    in the mix. Rows with equal id and text count as one document. Reruns agree.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"), F.struct(size.alias("size"), F.col(source_col).alias("source")).alias("doc"))
    sizes = materialize(own.groupBy("doc_id", "version").agg(F.max("doc").alias("doc")).select("doc_id", "version", "doc.*"))
    targets = materialize(source_targets(sizes))
    hashed = F.xxhash64("doc_id", "version")
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "version", "size", "source_no", "source_size", "target", hashed.alias("place"),
        F.shiftright(hashed, 52).alias("bucket"))
    known = materialize(known)

    least, words, n_sources = targets.agg(
        F.min(F.when(F.col("target") > 0, F.col("target"))), F.sum("source_size"), F.count("*")).first()
    block = max(1, min(_BLOCK_WORDS, int((least or 0) // _BLOCKS_PER_TARGET)))
    slots = materialize(_slots(spark.range((words or 0) // block), targets, 1024 + 4 * n_sources))
    slots = running_total(slots, "source_no", "bucket", ["slot"], "one", "nth")

    placed = running_total(known.where("size > 0"), "source_no", "bucket", ["place", "doc_id", "version"], "size", "before")
    at = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
    at = at.withColumn("begin", F.col("pass") * F.col("source_size") + F.col("before"))
    at = at.withColumn("nth", F.explode(F.sequence(
        F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    first = F.greatest(F.col("nth") * block, F.col("begin"))
    last = F.least((F.col("nth") + 1) * block, F.col("begin") + F.col("size"))
    parts = at.select("source_no", "nth", "doc_id", "version", (first - F.col("begin")).alias("first"), (last - first).alias("words"))
    return slots.join(parts, ["source_no", "nth"]).select("slot", "doc_id", "version", "source_no", "first", "words"), known


def _slots(points: DataFrame, targets: DataFrame, cells: int) -> DataFrame:
    """Each slot's source. [0, 1) is cut into cells, so that points and shares meet in an equi-join."""
    order = Window.partitionBy(F.lit(0)).orderBy("source_no")
    end, total = F.sum("target").over(order), F.sum("target").over(Window.partitionBy(F.lit(0)))
    shares = targets.where("target > 0").select("source_no", ((end - F.col("target")) / total).alias("lo"), (end / total).alias("hi"))
    last = F.max("hi").over(Window.partitionBy(F.lit(0)))
    shares = shares.withColumn("hi", F.when(F.col("hi") == last, 1.0).otherwise(F.col("hi")))
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("lo") * cells), F.floor(F.col("hi") * cells))))
    point = (F.col("id") + 0.5) * GOLDEN
    points = points.select(F.col("id").alias("slot"), (point - F.floor(point)).alias("at"))
    points = points.withColumn("cell", F.floor(F.col("at") * cells))
    found = points.join(shares, "cell").where("at >= lo and at < hi")
    return found.select("slot", "source_no", F.floor(F.col("slot") / _SLOTS_PER_BUCKET).alias("bucket"), F.lit(1).alias("one"))
