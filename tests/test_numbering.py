"""Skew-safe row numbering equals a plain window, with a hot group spread over
several partitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfspark.operators.common import number_rows, page, top_k_per_group


def test_number_rows_matches_window_with_hot_group(spark):
    # One group holds a third of the rows; NULL groups are a group too.
    rows = [(1 if i % 3 == 0 else (None if i % 17 == 0 else i % 50), i % 97, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g int, t int, id int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_rows(df, [F.desc("t"), F.asc("id")], ["g"]).select("id", "pos")
        w = Window.partitionBy("g").orderBy(F.desc("t"), F.asc("id"))
        want = df.select("id", F.row_number().over(w).alias("pos"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        glob = number_rows(df, [F.asc("id")]).select("id", "pos").collect()
        assert sorted((r.id + 1, r.pos) for r in glob) == [(i + 1, i + 1) for i in range(6000)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_page_and_top_k(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(100)], "g int, v int")
    p = page(df, [F.desc("v")], offset=25, size=25).collect()
    assert [(r.pos, r.v) for r in p] == [(26 + i, 74 - i) for i in range(25)]
    top = top_k_per_group(df, ["g"], [F.desc("v")], 3).collect()
    assert sorted((r.g, r.rank, r.v) for r in top) == sorted(
        (g, k + 1, max(v for v in range(100) if v % 4 == g) - 4 * k) for g in range(4) for k in range(3)
    )



@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 20)), min_size=1, max_size=300),
    st.sampled_from([1, 3, 8]),
)
def test_number_rows_property(spark, rows, parts):
    data = [(g, t, i) for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, t int, id int")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.pos for r in number_rows(df, [F.desc("t"), F.asc("id")], ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        want.update({r[2]: k + 1 for k, r in enumerate(members)})
    assert got == want
