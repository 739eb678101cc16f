"""Jobs that compare catalogue entries with each other or with changes to come."""

import os

from shelfspark.operators import changes as C
from shelfspark.operators import search as S
from shelfspark.plans import changes, jobs
from shelfspark.sources.tables import RECORD_COLUMNS, SCHEMAS, read_table

from .test_edge_cases import NOW


def test_preview_equals_what_the_upload_changes(spark, data_root):
    text = lambda v: str(v).lower() if isinstance(v, bool) else None if v is None else str(v)
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        given = {r.id: r for r in read_table(spark, d, "records").collect()}
        loaded = {r.id: r for r in changes.upload_ingest(spark, d).collect()}
        want = {
            (i, c): (text(r[c]), text(loaded[i][c])) for i, r in given.items()
            for c in RECORD_COLUMNS if not c.startswith("updated") and r[c] != loaded[i][c]
        }
        rows = changes.preview_uploads(spark, d).collect()
        assert {(r.id, r.field): (r.old_value, r.new_value) for r in rows} == want and len(rows) == len(want) > 0
        assert all(r.erased == (bool((r.old_value or "").strip()) and not (r.new_value or "").strip()) for r in rows)


def test_missing_documents_under_other_codes(spark):
    """Invented entries."""
    rows = [
        (1, "A1", "Inquérito policial nº 5.111/1926 - Jurandé Quevedo x Tarcila Valverde", False),
        (2, "B1", "Autos 5111/1926, partes: Quevedo (Jurande), Valverde (Tarcila)", True),
        (3, "B2", "Recibo 5111/1926 de Tarcila Morvedo", True),  # one name only
        (4, " a1 ", "Inquérito policial nº 5111/1926 - Jurandé Quevedo x Tarcila Valverde", True),  # the same code
        (5, "C1", "Mapa nº 12/1930 - Dalva Jacintel", None),
        (6, "C2", "Mapa nº 12/1931 - Dalva Jacintel", True),  # another year
        (7, None, "Carta nº 9/1940 - Odilo Esterlo", None),
        (8, None, "De Odilo Esterlo, carta 09/1940", True),
        (9, "D", None, False), (10, "E", "", True),
    ]
    names = SCHEMAS["records"].names
    full = [tuple(dict(zip(("id", "code", "title", "located"), r)).get(c) for c in names) for r in rows]
    found = S.missing_under_other_entry(spark.createDataFrame(full, SCHEMAS["records"])).collect()
    assert sorted((r.id, r.found_id) for r in found) == [(1, 2), (7, 8)]


def test_merging_doubles_loses_no_attempt(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    out = jobs.merge_double_entries(spark, d, scratch, NOW)
    records, removed = spark.read.parquet(out["records"]), spark.read.parquet(out["removed_records"])
    assert records.count() + removed.count() == read_table(spark, d, "records").count() and removed.count() > 0
    attempts, given = spark.read.parquet(out["attempts"]), read_table(spark, d, "attempts")
    assert attempts.count() == given.count()
    assert attempts.join(removed, attempts.record_id == removed.id, "left_semi").count() == 0
    assert removed.join(records, removed.kept_id == records.id, "left_anti").count() == 0


def test_merging_doubles_deals_the_catalogue_once(spark):
    """Invented entries, some without an id or there twice."""
    rows = [(1, "a1", "old"), (2, " A1", None), (3, "B", "x"), (4, None, "y"), (4, None, "y"), (None, "C", "z")]
    names = SCHEMAS["records"].names
    records = spark.createDataFrame([tuple(dict(zip(("id", "code", "title"), r)).get(c) for c in names) for r in rows], SCHEMAS["records"])
    attempts = spark.createDataFrame([(1, 1), (2, 2), (2, 2), (3, 4), (4, 9), (5, None)], "id long, record_id long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = C.merge_double_entries(records, attempts)
        got = sorted(((r.id, r.code, r.title, r.attempts) for r in merged.collect()), key=str)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [(2, "A1", "old", 2), (3, "B", "x", 0), (4, None, "y", 1), (4, None, "y", 1), (None, "C", "z", 0)]
    assert "ReusedExchange" in plan.split("Initial Plan")[0]
