"""Shared building blocks: row numbering, top-k, calendar spines, latest row per key.

Scale notes
-----------
A ``Window.partitionBy(g).orderBy(o)`` sends each group to one task. In this
catalogue a single division holds a fifth or more of all records and a single
record can hold a tenth of all search attempts, so numbering rows inside such a
group with a plain window does not scale. ``number_rows`` instead range-sorts on
the composite (group, order) key, which splits a hot group over many tasks, and
turns per-partition positions into group positions with a small offsets table.
"""

from __future__ import annotations

import atexit
import contextlib
import datetime as dt
import uuid
import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Where the tables that ``materialize`` returned are stored.
_stored: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which all machines share.

    A local session without one uses a folder under the SQL warehouse; on a
    cluster that could be a different disk on every machine, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this process wrote, unless its session has ended."""
    with contextlib.suppress(Exception):
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it
    back from there.

    Used where later steps must see exactly the same rows (positions derived
    from partition ids), and to cut long lineages: a lost executor then
    re-reads files instead of recomputing. One columnar write job; the read
    back prunes columns like any table. The table is removed by ``discard`` or
    when the process ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _stored[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once nothing will read them again."""
    for table in tables:
        _remove(table.sparkSession, _stored.pop(table))


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "pos",
    kind: str = "long",
) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group by ``order``, of type ``kind``.

    ``order`` must be a total order within a group (end it with a unique key).

    The rows are range-partitioned on (group, order) and sorted, so a hot group
    spreads over many tasks, and each row is tagged with its partition and its
    index there. The tagged rows are materialized once: range bounds come from
    sampling, so two evaluations could place rows differently. Positions are
    then the index inside the partition plus the number of rows of the same
    group in earlier partitions, from a small per-(partition, group) table.
    """
    keys = [F.col(c) for c in partition_by]
    sort_keys = [c.asc_nulls_first() for c in keys] + _cols(order)
    ranged = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tagged = materialize(
        ranged.withColumn("__nr_pid", F.spark_partition_id()).withColumn("__nr_mid", F.monotonically_increasing_id())
    )
    # One row per (partition, group): where the group starts in that partition
    # and how many of its rows the partition holds. A group spans at most all
    # partitions, so the offsets window below is bounded per group.
    stats = tagged.groupBy("__nr_pid", *partition_by).agg(
        F.min("__nr_mid").alias("__nr_first"), F.count(F.lit(1)).alias("__nr_n")
    )
    w = Window.partitionBy(*partition_by).orderBy("__nr_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("__nr_before", F.coalesce(F.sum("__nr_n").over(w), F.lit(0))).drop("__nr_n")
    joined = join_null_safe(tagged, offsets, ["__nr_pid", *partition_by], "inner")
    pos = (F.col("__nr_mid") - F.col("__nr_first") + F.col("__nr_before") + 1).cast(kind)
    return joined.withColumn(name, pos).drop("__nr_pid", "__nr_mid", "__nr_first", "__nr_before")


def running_totals(df: DataFrame, keys: Sequence[str], at: str, order: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Add ``<amount>_so_far`` for each of ``amounts``: its total over the rows of
    the same group up to this row, by ``order``, which must begin with the timestamp ``at``.

    Rows are added up within their day, and the days before come as one total
    each, so a group that holds a large share of all rows spreads over its days.
    Rows in which a key or ``at`` is NULL drop out.
    """
    dated = df.withColumn("_day", F.to_date(at))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(*[F.sum(a).alias(a) for a in amounts])
    days = days.select(*keys, "_day", *[F.coalesce(F.sum(a).over(before), F.lit(0)).alias(f"_{a}_before") for a in amounts])
    within = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dated.join(days, [*keys, "_day"]).select(
        *df.columns, *[(F.sum(a).over(within) + F.col(f"_{a}_before")).alias(f"{a}_so_far") for a in amounts]
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of the keys.

    Grant and catalogue keys may be NULL in dirty rows; a plain equi-join would
    silently drop them.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(left[k], F.col(f"_r_{k}")))
    return out.drop(*[f"_r_{k}" for k in keys])


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[str | Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank.

    ``row_number() <= k`` is planned with a partial ``WindowGroupLimit`` before
    the shuffle, so at most ``k`` rows per group and input partition move.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "rank") -> DataFrame:
    """Global top-k with rank. ``orderBy().limit()`` plans as TakeOrderedAndProject,
    so only ``k`` rows per partition reach the final task."""
    return page(df, order, offset=0, size=k, name=name)


def page(
    df: DataFrame, order: Sequence[str | Column], offset: int, size: int, name: str = "pos"
) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of ``df`` in ``order``, numbered.

    The limit is applied before numbering, so the single-partition window only
    ever sees ``offset + size`` rows.
    """
    order_cols = _cols(order)
    head = df.orderBy(*order_cols).limit(offset + size)
    w = Window.orderBy(*order_cols)
    numbered = head.withColumn(name, F.row_number().over(w))
    return numbered.where(F.col(name) > offset)


def day_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias(name)
    )


def month_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "month") -> DataFrame:
    """One row per month start from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias(name)
    )
