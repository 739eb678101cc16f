"""Hand-written edge cases, each on a few rows built here. Codes, usernames
and notes are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from shelfspark.functions.dates import upload_date
from shelfspark.functions.rules import percent
from shelfspark.operators import access as A
from shelfspark.operators import changes as C
from shelfspark.operators import ingest as I
from shelfspark.operators import reports as R
from shelfspark.operators import search as S
from shelfspark.plans import changes
from shelfspark.sources.tables import SCHEMAS

NOW = dt.datetime(2026, 6, 30, 12)


def _records(spark, rows):
    """Records with only the given fields set (a dict per row)."""
    names = [f.name for f in SCHEMAS["records"].fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["records"])


def test_missing_rules_disagree(spark):
    recs = _records(spark, [{"id": 1, "notes": "Não localizado"}, {"id": 2, "notes": "x NÃO LOCALIZADO"},
                            {"id": 3, "notes": "nao localizado"}, {"id": 4, "notes": None}])
    assert R.note_kpis(recs).first().missing == 2
    assert recs.where(F.col("notes") == "Não localizado").count() == 1


def test_flag_kpis_and_empty_table(spark):
    recs = _records(spark, [{"id": 1, "located": True}, {"id": 2, "located": False}, {"id": 3, "located": None}])
    assert tuple(R.flag_kpis(recs).first()) == (3, 1, 2, 66.67)
    assert tuple(R.flag_kpis(recs.where("false")).first()) == (0, 0, 0, 0.0)
    assert tuple(R.note_kpis(recs.where("false")).first()) == (0, 0, 0.0)


def test_division_variants(spark):
    recs = _records(spark, [{"id": 1, "division": "DIJUD"}, {"id": 2, "division": " DIJUD "}, {"id": 3, "division": "dijud"}])
    assert R.missing_rate_by_division(recs).count() == 3
    assert R.count_divisions(recs).first()[0] == 2
    assert [tuple(r) for r in R.top_divisions(recs).collect()] == [(1, "DIJUD", 3, 0, 3)]


def test_empty_month_is_zero_filled(spark):
    recs = _records(spark, [{"id": 1, "inserted_at": dt.datetime(2026, 1, 5, 9), "located": True},
                            {"id": 2, "inserted_at": dt.datetime(2026, 3, 5, 9)}])
    rows = {r.label: (r.located, r.missing) for r in R.monthly_intake(recs, "2026-06-30").collect()}
    assert len(rows) == 12 and rows["02/2026"] == (0, 0) and rows["01/2026"] == (1, 0) and rows["03/2026"] == (0, 1)


def test_blank_keys_and_dates(spark):
    df = spark.createDataFrame([("f", 2, None, "DIJUD"), ("f", 3, " ", "DIJUD"), ("f", 4, "A", " dijud ")],
                               "source_file string, row_no long, code string, division string")
    keyed = {r.row_no: (r.outcome, r.division) for r in I.require_keys(df).collect()}
    assert keyed == {2: ("skipped", "DIJUD"), 3: ("skipped", "DIJUD"), 4: ("valid", "DIJUD")}
    dates = spark.createDataFrame([("03/04/2001",), ("31/02/2001",)], "s string").select(upload_date("s")).collect()
    assert [r[0] for r in dates] == [dt.date(2001, 4, 3), None]


def _upload(spark, files, rows):
    f = spark.createDataFrame(files, "source_file string, uploaded_by string, uploaded_at timestamp_ntz, "
                                     "sheet_name string, headers array<string>")
    r = spark.createDataFrame(rows, "source_file string, row_no long, cells array<string>")
    return f, r


def test_unknown_division_rejects_whole_file_and_new_code_repeats(spark):
    heads = ["Código de Referência", "Divisão", "Título"]
    files, rows = _upload(spark, [("a.xlsx", None, NOW, "S", heads), ("b.xlsx", None, NOW, "S", heads)], [
        ("a.xlsx", 2, ["X1", "DIJUD", "one"]), ("a.xlsx", 3, ["X2", "OUTRA", "two"]),
        ("b.xlsx", 2, ["NEW", "DIPEX", "first"]), ("b.xlsx", 3, ["NEW", "DIPEX", "second"]),
        ("b.xlsx", 4, ["NEW", "DIPEX", "third"]),
    ])
    batch = I.prepare_upload(files, rows)
    assert {r.source_file: r.reason for r in batch.checked.collect()} == {"a.xlsx": "unknown_division", "b.xlsx": None}
    recs = _records(spark, [{"id": 7, "code": "OLD", "title": "kept"}])
    assigned = I.assign_codes(recs, batch.valid, files)
    outcomes = sorted((r.row_no, r.outcome) for r in I.upsert_records(batch.valid, assigned).collect())
    assert outcomes == [(2, "inserted"), (3, "updated"), (4, "updated")]
    new = {r.code: r for r in I.apply_upload(recs, assigned, "carga", NOW).collect()}
    assert new["NEW"].title == "third" and new["NEW"].updated_at == NOW and new["NEW"].id > 7
    assert new["OLD"].title == "kept"


def test_existing_code_without_title_column_clears_title(spark):
    files, rows = _upload(spark, [("c.xlsx", None, NOW, "S", ["codigo_referencia", "DIVISAO"])],
                          [("c.xlsx", 2, ["OLD", "DIDOC"])])
    batch = I.prepare_upload(files, rows)
    recs = _records(spark, [{"id": 7, "code": "OLD", "title": "will go", "inserted_by": "x"}])
    out = I.apply_upload(recs, I.assign_codes(recs, batch.valid, files), "carga", NOW).collect()
    assert [(r.id, r.title, r.division, r.inserted_by, r.updated_by) for r in out] == [(7, None, "DIDOC", "x", "carga")]


def test_manual_entries(spark):
    entries = spark.createDataFrame([
        (1, "u", "A", "N", None, None, None, "DIJUD"),
        (2, "u", None, None, None, None, None, "DIJUD"),
        (3, "u", None, "Livro 1", None, None, None, "DIPEX"),
        (4, "u", None, "Livro 1", None, None, None, "DIPEX"),
    ], "seq long, submitted_by string, code string, notation string, number string, box string, bundle string, division string")
    for c in ("collection", "title", "shelf", "registered_on", "located_on", "located", "notes"):
        entries = entries.withColumn(c, F.lit(None).cast("string"))
    v = {r.seq: r.reason for r in I.validate_entries(entries).collect()}
    assert v == {1: "both_keys", 2: "no_key", 3: None, 4: None}
    recs = _records(spark, [{"id": 10, "code": "Z"}])
    out = I.upsert_entries(recs, entries, NOW).collect()
    assert sorted(r.id for r in out) == [10, 13, 14]


def test_success_then_failure_keeps_flag_and_no_date(spark):
    recs = _records(spark, [{"id": 1, "located": False}])
    att = spark.createDataFrame([(1, 1, "ENCONTRADO", "ana", dt.datetime(2026, 1, 1)),
                                 (2, 1, "NAO_ENCONTRADO", "bob", dt.datetime(2026, 2, 1))],
                                "id long, record_id long, status string, created_by string, created_at timestamp_ntz")
    r = C.mark_found(recs, att).first()
    assert (r.located, r.located_on, r.updated_by) == (True, None, "ana")


def test_wildcards_and_day_bounds(spark):
    recs = _records(spark, [{"id": 1, "notation": "A_1", "division": "DIPEX"}, {"id": 2, "notation": "AB1", "division": "DIPEX"}])
    assert S.division_search(recs, "dipex", "notation", "a_1").count() == 2
    log = spark.createDataFrame([(1, dt.datetime(2001, 7, 20, 23, 59, 59)), (2, dt.datetime(2001, 7, 21, 0, 0))],
                                "id long, created_at timestamp_ntz")
    for c in ("created_by", "entity_type", "action", "details"):
        log = log.withColumn(c, F.lit("x"))
    got = S.search_audit(log, date_from=dt.date(2001, 7, 1), date_to=dt.date(2001, 7, 20)).collect()
    assert [r.id for r in got] == [1]


def test_latest_record_by_normalized_code(spark):
    recs = _records(spark, [{"id": 1, "code": "a"}, {"id": 2, "code": "A"}])
    probes = spark.createDataFrame([(1, "a", None)], "seq long, code string, notation string")
    assert S.lookup_latest(recs, probes).first().record_id == 2


def test_page_grant_ignores_case_division_grant_does_not(spark):
    users = spark.createDataFrame([(1, "user7", 0, None)], "id long, username string, is_admin int, department string")
    pg = spark.createDataFrame([("search", "USER7")], "page string, username string")
    dg = spark.createDataFrame([("USER7", "DIJUD")], "username string, division string")
    req = spark.createDataFrame([("user7", "search")], "username string, page string")
    assert A.check_page_access(req, users, pg).first().allowed is True
    recs = _records(spark, [{"id": 1, "division": "DIJUD"}])
    assert A.allowed_divisions(users, dg, recs).count() == 0


def test_edit_to_a_taken_code_is_rejected(spark):
    recs = _records(spark, [{"id": 1, "code": "C1", "division": "DIJUD"}, {"id": 2, "code": "C2", "division": "DIJUD"}])
    edits = spark.createDataFrame([(1, "u", 1, "C2", "DIJUD")],
                                  "seq long, submitted_by string, record_id long, code string, division string")
    for c in ("collection", "title", "notation", "shelf", "notes", "registered_on", "located_on", "located"):
        edits = edits.withColumn(c, F.lit(None).cast("string"))
    new, rejected = C.update_by_id(recs, edits, NOW)
    assert [r.reason for r in rejected.collect()] == ["code_taken"]
    assert sorted((r.id, r.code) for r in new.collect()) == [(1, "C1"), (2, "C2")]


def test_known_percentages(spark):
    df = spark.createDataFrame([(1, 32), (1, 4000), (0, 0), (323629, 3767321), (3353, 1449737), (508, 3353)],
                               "p long, w long")
    got = [r[0] for r in df.select(percent("p", "w")).collect()]
    assert got == [3.12, 0.03, 0.0, 8.59, 0.23, 15.15]
    three = df.where("p = 3353").select(percent("p", F.lit(3767321), 3)).first()[0]
    assert three == 0.089
    one = [r[0] for r in spark.createDataFrame([(1124,), (508,), (22,), (1654,)], "p long")
           .select(percent("p", F.lit(3353), 1)).collect()]
    assert one == [33.5, 15.2, 0.7, 49.3]


def test_new_ids_differ_whatever_the_row_numbers(spark):
    heads = ["codigo_referencia", "divisao"]
    files, rows = _upload(spark, [("a.xlsx", None, NOW, "S", heads), ("b.xlsx", None, NOW, "S", heads)], [
        ("a.xlsx", 2, ["A", "DIJUD"]), ("a.xlsx", 2**20 + 2, ["B", "DIJUD"]), ("b.xlsx", 2, ["C", "DIJUD"]), ("b.xlsx", 2**40, ["D", "DIJUD"])])
    ids = [r.record_id for r in I.assign_codes(_records(spark, [{"id": 7, "code": "OLD"}]), I.prepare_upload(files, rows).valid, files).collect()]
    assert len(set(ids)) == 4 and min(ids) > 7


def test_nightly_changes_follow_one_another(spark, scratch):
    """Invented changes: a record gives up its code, an upload brings that code anew, a later edit finds it."""
    def table(name, rows):
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{scratch}/{name}.parquet")

    table("records", [{"id": 1, "code": "A", "title": "old", "division": "DIJUD"}, {"id": 2, "code": " ", "title": "blank"}])
    table("record_edits", [
        {"seq": 1, "form": "edit_by_id", "submitted_by": "ana", "record_id": 1, "code": "B", "title": "moved", "division": "DIJUD"},
        {"seq": 2, "form": "manual_entry", "submitted_by": "rui", "code": "C", "title": "typed", "division": "DIPEX"},
        {"seq": 3, "form": "edit_by_code", "submitted_by": "eva", "code": "A", "title": "edited", "division": "DIDOC"},
        {"seq": 4, "form": "edit_description", "submitted_by": "eva", "code": "C", "title": "described", "division": "DIPEX"}])
    table("upload_files", [{"source_file": "f.xlsx", "uploaded_at": NOW, "headers": ["codigo_referencia", "divisao", "titulo"]}])
    table("upload_rows", [{"source_file": "f.xlsx", "row_no": 2, "cells": ["A", "DIJUD", "uploaded"]}])
    found = {"status": "ENCONTRADO", "created_by": "leo", "created_at": NOW}
    table("attempts", [{"id": i, "record_id": i, **found} for i in (1, *range(3, 12))])
    out = changes.nightly_catalogue(spark, scratch).collect()
    assert sorted((r.code, r.title, r.division, bool(r.located), r.updated_by) for r in out) == [
        (" ", "blank", None, False, None), ("A", "edited", "DIDOC", False, "eva"),
        ("B", "moved", "DIJUD", True, "leo"), ("C", "described", "DIPEX", False, None)]
    assert len({r.id for r in out}) == 4 and {r.id for r in out if r.title in ("moved", "blank")} == {1, 2}


def test_spellings_merge_into_the_commonest(spark):
    rows = [("Caixa 1", "não localizado"), (" Caixa 1", None), ("CAIXA 1", "ok"), ("caixa 2", None), (" ", None), (None, None)]
    df = spark.createDataFrame([(None, n, notes) for n, notes in rows], "division string, notation string, notes string")
    assert sorted(map(tuple, R.merge_variants(df).select("value", "keep", "spellings", "records", "missing", "pct_missing").collect())) == [
        ("CAIXA 1", "Caixa 1", 3, 3, 1, 33.33), ("CAIXA 2", "caixa 2", 1, 1, 0, 0.0)]
    assert {r.stored: r.keep for r in R.spelling_map(df).collect()} == {
        "Caixa 1": "Caixa 1", " Caixa 1": "Caixa 1", "CAIXA 1": "Caixa 1", "caixa 2": "caixa 2"}


def test_fragments_are_read_literally(spark):
    codes = spark.createDataFrame([(1, "BR_A_1"), (2, "BRxA1"), (3, " br_a_1-%"), (4, None), (5, "LONGCODE-123456")], "id long, code string")
    wanted = spark.createDataFrame([("_A",), ("a_1",), ("1-%",), ("ngcode-12345",), ("zz",)], "fragment string")
    got = sorted((r.fragment, r.id) for r in S.match_fragments(codes, wanted).collect())
    assert got == [("1-%", 3), ("_A", 1), ("_A", 3), ("a_1", 1), ("a_1", 3), ("ngcode-12345", 5)]
