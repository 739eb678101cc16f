"""Prefix suggestions against brute force; sketches within their bounds."""

import os
import re

from pyspark.sql import functions as F

from shelfspark.operators import reports as R
from shelfspark.operators import search as S
from shelfspark.sources.tables import read_table


def _like_prefix(prefix):
    p = prefix.strip().upper()
    return re.compile("".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in p), re.S)


def test_suggest_codes_brute_force(spark, data_root):
    d = os.path.join(data_root, "odd")
    codes = sorted({r.code for r in read_table(spark, d, "records", ["code"]).collect() if r.code is not None})
    # Prefixes typed into the search box, made up for the test.
    prefixes = ["AXJUD_PRO_00", "axpex_", "AX", "a", " AXDAS_INV ", "AXDOC_T_S", "%0", "zz"]
    df = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    got = {}
    for r in S.suggest_codes(read_table(spark, d, "records", ["code"]), df).collect():
        got.setdefault(r.prefix, []).append((r.rank, r.code))
    for p in prefixes:
        want = [] if len(p.strip()) < 2 else [c for c in codes if _like_prefix(p).match(c.upper())][:20]
        assert [c for _, c in sorted(got.get(p, []))] == want, p


def test_suggestions_leave_values_where_they_are(spark):
    values = spark.range(5000).select(F.concat(F.lit("ab"), F.col("id") % 1000).alias("code"))
    found = S.suggest_codes(values, spark.createDataFrame([("ab",), ("AB99",)], "prefix string"), k=3)
    assert sorted(map(tuple, found.collect())) == [
        ("AB99", 1, "ab99"), ("AB99", 2, "ab990"), ("AB99", 3, "ab991"), ("ab", 1, "ab0"), ("ab", 2, "ab1"), ("ab", 3, "ab10")]
    # Only the first values of each batch of rows reach the step that makes them distinct.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "SortMergeJoin" not in plan


def test_long_fragments_cut_codes_into_long_pieces_only(spark):
    codes = spark.createDataFrame([(1, "AB_CDE_0001"), (2, " ab_cde_0002"), (3, None)], "id long, code string")
    found = S.match_fragments(codes, spark.createDataFrame([("b_cde_000",), ("CDE_0002",)], "fragment string"))
    assert sorted((r.fragment, r.id) for r in found.collect()) == [("CDE_0002", 2), ("b_cde_000", 1), ("b_cde_000", 2)]
    sizes = re.findall(r"substring\([^()]*(?:\([^()]*\))?[^()]*, (\d+)\)", found._jdf.queryExecution().optimizedPlan().toString())
    assert set(sizes) == {"8"}
    none = S.match_fragments(codes, spark.createDataFrame([], "fragment string"))
    assert none.columns == found.columns and none.count() == 0


def test_approx_top_notations_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    records = read_table(spark, d, "records", ["notation"])
    n = records.count()
    exact = {r.notation: r.total for r in records.select(F.trim("notation").alias("notation"))
             .where(F.col("notation") != "").groupBy("notation").agg(F.count("*").alias("total")).collect()}
    top = sorted(exact.values(), reverse=True)
    tenth = top[9] if len(top) >= 10 else 0
    e = 0.001 * n
    got = R.approx_top_notations(records).collect()
    assert len(got) <= 10
    for r in got:
        assert abs(r.total - exact[r.notation]) <= e
        assert exact[r.notation] >= tenth - 2 * e
    returned = {r.notation for r in got}
    assert all(k in returned for k, v in exact.items() if v > tenth + 2 * e)


def test_approx_daily_searchers_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    attempts = read_table(spark, d, "attempts")
    counted = R.counted_attempts(attempts)
    exact = {r.day: r.n for r in counted.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("created_by").alias("n")).collect()}
    got = {r.day: r.searchers for r in R.approx_daily_searchers(attempts).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
