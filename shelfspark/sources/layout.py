"""A copy of the catalogue laid out for work on single divisions.

Division values are written in many ways, so a filter on the normalized value
has to read every file. Here the rows lie in one folder per normalized division,
and a search or listing of a division reads that folder alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import division_upper_key

_KEY = "division_key"


def write_by_division(records: DataFrame, path: str) -> None:
    """Write ``records`` to the new folder ``path``, one subfolder per trimmed, upper-cased
    division; those without one go together. Every task writes what it holds, so a large division
    is spread over many files and nothing is shuffled."""
    key = F.coalesce(division_upper_key(), F.lit(""))
    records.withColumn(_KEY, key).write.mode("errorifexists").partitionBy(_KEY).parquet(path)


def read_division(spark: SparkSession, path: str, division: str) -> DataFrame:
    """The records of one division, however it is written in them. Other divisions' files are not read."""
    stored = spark.read.parquet(path).drop(_KEY).schema
    # Folder names are text, also where all of them look like numbers.
    rows = spark.read.schema(T.StructType([*stored.fields, T.StructField(_KEY, T.StringType())])).parquet(path)
    return rows.where(F.col(_KEY) == division.strip().upper()).drop(_KEY)
