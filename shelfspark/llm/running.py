"""Running totals that no single task has to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, bucket: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` before this one.

    ``bucket`` deals a group's rows into consecutive runs of the order
    (bucket, *order). Totals run inside each bucket, and a small table of bucket
    sums says where each starts, so a hot group spreads over many tasks.
    ``rows`` is read twice: pass a stored table. ``group`` and ``bucket`` hold no nulls.
    """
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*before)
    across = Window.partitionBy(group).orderBy(bucket).rowsBetween(*before)
    sums = rows.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    starts = sums.select(group, bucket, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_start"))
    own = rows.withColumn("_own", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return own.join(starts, [group, bucket]).withColumn(name, F.col("_own") + F.col("_start")).drop("_own", "_start")
