"""Partitioned reads from an external relational database.

The case-file index lives in another database. ``scan_jdbc`` reads a table in
parallel ranges of a numeric column and keeps the row filter at the source, so
only matching rows cross the network. Spark's column partitioning makes the
first range open below and the last open above (NULL keys go to the first), so
no row is lost or read twice at range edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Lowest and highest value of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    lo, hi = row[0], row[1]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    where: str | None = None,
    columns: list[str] | None = None,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``split_column``.

    ``where`` is SQL for the source database, applied there through a derived
    table (use it for predicates Spark cannot push down, such as a
    case-insensitive ``LIKE``); simple ``DataFrame.where`` filters on the result
    are pushed down by Spark as well.
    """
    props = dict(properties or {})
    cols = ", ".join(columns) if columns else "*"
    source = f"(SELECT {cols} FROM {table}{' WHERE ' + where if where else ''}) src"
    lo, hi = bounds if bounds is not None else split_bounds(spark, url, table, split_column, props)
    return spark.read.jdbc(
        url,
        source,
        column=split_column,
        lowerBound=lo,
        upperBound=max(hi, lo + 1),
        numPartitions=max(1, num_partitions),
        properties=props,
    )
