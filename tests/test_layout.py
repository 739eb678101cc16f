import os

from pyspark.sql import functions as F

from shelfspark.operators import search as S
from shelfspark.sources.layout import read_division, write_by_division
from shelfspark.sources.tables import read_table


def test_a_division_is_read_without_the_others(spark, data_root, scratch):
    records = read_table(spark, os.path.join(data_root, "odd"), "records")
    path = f"{scratch}/by-division"
    write_by_division(records, path)
    own = read_division(spark, path, " dipex ")
    assert own.columns == records.columns
    wanted = records.where(F.upper(F.trim("division")) == "DIPEX")
    assert wanted.count() and sorted(map(str, own.collect())) == sorted(map(str, wanted.collect()))
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(division_key" in plan
    # Searches take it in place of the whole catalogue.
    term = ("DIPEX", "notation", "caixa")
    assert sorted(map(str, S.division_search(own, *term).collect())) == sorted(map(str, S.division_search(records, *term).collect()))
    # Records without a division lie together.
    blank = spark.read.parquet(f"{path}/division_key=__HIVE_DEFAULT_PARTITION__")
    assert blank.count() == records.count() - records.where(F.length(F.trim("division")) > 0).count()
