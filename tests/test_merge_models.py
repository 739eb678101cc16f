"""Keyed merges and ordered grant changes against row-at-a-time models.

Each model applies the changes one by one, in order, with plain Python
dictionaries, the way the catalogue forms apply them; the Spark jobs do the
same work as set operations and must end in the same state.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import access as A
from shelfspark.operators import changes as C
from shelfspark.operators import ingest as I
from shelfspark.plans import access as plans_access
from shelfspark.plans import changes as plans_changes
from shelfspark.sources.tables import RECORD_COLUMNS, read_table

NOW = dt.datetime(2026, 6, 30, 12, 0, 0)
DIVISIONS = {"DIJUD", "DIPEX", "DIDOP", "DIDOC", "DIDAS"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _records(spark, d):
    return {r["id"]: r.asDict() for r in read_table(spark, d, "records").collect()}


# ------------------------------------------------------------------ uploads
def _upload_model(spark, d):
    files, rows = read_table(spark, d, "upload_files"), read_table(spark, d, "upload_rows")
    batch = I.prepare_upload(files, rows)
    valid = sorted(batch.valid.collect(), key=lambda r: (r["source_file"], r["row_no"]))
    recs = _records(spark, d)
    by_code = {r["code"]: i for i, r in recs.items() if r["code"] is not None and r["code"].strip(" ") != ""}
    outcome, new_codes, touched = {}, set(), {}
    for r in valid:
        code = r["code"]
        if code in by_code:
            outcome[(r["source_file"], r["row_no"])] = "updated"
            key = by_code[code]
        else:
            outcome[(r["source_file"], r["row_no"])] = "inserted"
            key = ("new", code)
            by_code[code] = key
            new_codes.add(code)
        touched.setdefault(key, []).append(r)
    return recs, valid, outcome, new_codes, touched


def test_upload_outcomes_match_sequential_model(spark, tables):
    _recs, valid, outcome, _new, _t = _upload_model(spark, tables)
    got = {(r["source_file"], r["row_no"]): r for r in plans_changes.upsert_records(spark, tables).collect()}
    assert {k: v["outcome"] for k, v in got.items()} == outcome
    max_id = max(_recs) if _recs else 0
    per_code = {}
    for r in got.values():
        per_code.setdefault(r["code"], set()).add(r["record_id"])
    assert all(len(ids) == 1 for ids in per_code.values())
    new_ids = [next(iter(ids)) for code, ids in per_code.items() if code in _new]
    assert len(set(new_ids)) == len(new_ids) and all(i > max_id for i in new_ids)


def test_upload_summary_counts(spark, tables):
    _recs, valid, outcome, _new, _t = _upload_model(spark, tables)
    summary = {r["source_file"]: r for r in plans_changes.ingest_summary(spark, tables).collect()}
    for f, s in summary.items():
        rows = [o for (sf, _), o in outcome.items() if sf == f]
        assert s["inserted"] == rows.count("inserted")
        assert s["updated"] == rows.count("updated")
        assert s["valid_rows"] == s["inserted"] + s["updated"]


def test_upload_ingest_final_table(spark, tables):
    recs, _valid, _outcome, new_codes, touched = _upload_model(spark, tables)
    got = plans_changes.upload_ingest(spark, tables).collect()
    by_id = {r["id"]: r.asDict() for r in got}
    fields = I.MERGED_FIELDS
    assert len(got) == len(recs) + len(new_codes)
    for rid, before in recs.items():
        after = by_id[rid]
        if rid in touched:
            last = touched[rid][-1]
            assert all(after[f] == last[f] for f in fields)
            assert after["updated_by"] == "carga.lote" and after["updated_at"] == NOW
            assert after["inserted_at"] == before["inserted_at"]
        else:
            assert after == before
    fresh = {r["code"]: r for i, r in by_id.items() if i not in recs}
    assert set(fresh) == new_codes
    for code, r in fresh.items():
        rows = touched[("new", code)]
        assert all(r[f] == rows[-1][f] for f in fields)
        assert r["inserted_by"] == "carga.lote" and r["inserted_at"] == NOW
        assert (r["updated_at"] is not None) == (len(rows) > 1)


# ------------------------------------------------------------------ edits by id
def _strip(s):
    return None if s is None or s.strip() == "" else s.strip()


def _iso(s):
    import re

    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def test_update_by_id_matches_sequential_model(spark, tables):
    recs = _records(spark, tables)
    edits = sorted(
        (r.asDict() for r in read_table(spark, tables, "record_edits").where(F.col("form") == "edit_by_id").collect()),
        key=lambda e: e["seq"],
    )
    holders = {r["code"]: i for i, r in recs.items() if r["code"] is not None}
    claims, state = {}, {i: dict(r) for i, r in recs.items()}
    for e in edits:
        code, div = _strip(e["code"]), (_strip(e["division"]) or "").upper() or None
        bad_date = any(e[c] not in (None, "") and _iso(e[c]) is None for c in ("registered_on", "located_on"))
        if e["record_id"] not in recs or div not in DIVISIONS or bad_date:
            continue
        if code is not None and code in holders and holders[code] != e["record_id"]:
            continue
        if code is not None:
            if claims.setdefault(code, e["record_id"]) != e["record_id"]:
                continue
        located = e["located"] == "true"
        lo = _iso(e["located_on"])
        if located and lo is None:
            lo = NOW.date()
        state[e["record_id"]].update(
            collection=e["collection"], title=e["title"], code=code, notation=e["notation"], shelf=e["shelf"],
            registered_on=_iso(e["registered_on"]), located_on=lo, notes=e["notes"], division=div,
            located=located, updated_by=e["submitted_by"], updated_at=NOW,
        )
    got = {r["id"]: r.asDict() for r in plans_changes.update_by_id(spark, tables).collect()}
    assert got == state


# ------------------------------------------------------------------ manual entries
def test_upsert_entries_matches_sequential_model(spark, tables):
    recs = _records(spark, tables)
    entries = sorted(
        (r.asDict() for r in read_table(spark, tables, "record_edits").where(F.col("form") == "manual_entry").collect()),
        key=lambda e: e["seq"],
    )
    state = {("old", i): dict(r) for i, r in recs.items()}
    by_code = {r["code"]: ("old", i) for i, r in recs.items() if r["code"] is not None}
    for e in entries:
        code, div = _strip(e["code"]), _strip(e["division"])
        notation = _strip(e["notation"])
        if notation is None:
            parts = [p for p in (_strip(e["number"]), _strip(e["box"]), _strip(e["bundle"])) if p]
            notation = ", ".join(parts) or None
        if div is None or (code is None) == (notation is None):
            continue
        vals = dict(
            collection=e["collection"], title=e["title"], notation=notation, shelf=e["shelf"],
            registered_on=_iso(e["registered_on"]), located_on=_iso(e["located_on"]), notes=e["notes"],
            division=div, located=e["located"] == "true",
        )
        if code is not None and code in by_code:
            state[by_code[code]].update(vals, updated_by=e["submitted_by"], updated_at=NOW)
        else:
            key = ("new", e["seq"])
            state[key] = dict(vals, code=code, inserted_by=e["submitted_by"], inserted_at=NOW,
                              updated_by=None, updated_at=None)
            if code is not None:
                by_code[code] = key
    got = [r.asDict() for r in plans_changes.upsert_entries(spark, tables).collect()]
    assert len(got) == len(state)
    max_id = max(recs) if recs else 0
    old = {r["id"]: r for r in got if r["id"] in recs}
    assert {i: r for i, r in old.items()} == {k[1]: v for k, v in state.items() if k[0] == "old"}
    new = [r for r in got if r["id"] not in recs]
    assert all(r["id"] > max_id for r in new) and len({r["id"] for r in new}) == len(new)

    def without_id(r):
        return tuple(sorted((k, str(v)) for k, v in r.items() if k != "id"))

    assert sorted(map(without_id, new)) == sorted(map(without_id, [v for k, v in state.items() if k[0] == "new"]))


# ------------------------------------------------------------------ grant commands
def test_apply_grant_commands_matches_sequential_model(spark, tables):
    pg = read_table(spark, tables, "page_grants").collect()
    dg = read_table(spark, tables, "division_grants").collect()
    state = {("page", r["username"], r["page"]) for r in pg} | {("division", r["username"], r["division"]) for r in dg}
    pages = set(A.PAGES)
    changes = []
    for c in sorted(read_table(spark, tables, "grant_audit").collect(), key=lambda r: r["id"]):
        page = c["page"]
        kind, target = ("division", page[8:]) if page is not None and page.startswith("DIVISAO:") else ("page", page)
        ok = target in (DIVISIONS if kind == "division" else pages)
        grant = {"CONCEDIDO": True, "GRANT": True, "REMOVIDO": False, "REMOVE": False}.get(c["action"])
        if not ok or grant is None or not c["username"]:
            continue
        key = (kind, c["username"], target)
        if grant and key not in state:
            state.add(key)
            changes.append((c["id"], kind, c["username"], target, "CONCEDIDO"))
        elif not grant and key in state:
            state.discard(key)
            changes.append((c["id"], kind, c["username"], target, "REMOVIDO"))
    got_changes, new_grants, _rej = A.apply_grant_commands(
        read_table(spark, tables, "grant_audit"), read_table(spark, tables, "page_grants"),
        read_table(spark, tables, "division_grants"),
    )
    assert sorted(tuple(r) for r in got_changes.collect()) == sorted(changes)
    assert {tuple(r) for r in new_grants.collect()} == state
    audit = plans_access.append_grant_audit(spark, tables).collect()
    assert len(audit) == len(changes)
    max_id = max(r["id"] for r in read_table(spark, tables, "grant_audit").collect())
    ids = [r["id"] for r in sorted(audit, key=lambda r: r["id"])]
    assert ids == list(range(max_id + 1, max_id + 1 + len(changes)))


def test_grant_commands_without_a_username_are_rejected(spark):
    # Commands made up for the test.
    log = [(1, "home", None, "GRANT"), (2, "home", "", "CONCEDIDO"), (3, "DIVISAO:DIJUD", None, "GRANT"), (4, "home", " ", "GRANT"), (5, "home", "ana", None)]
    commands = spark.createDataFrame(log, "id long, page string, username string, action string")
    held = spark.createDataFrame([("home", None)], "page string, username string")
    none = spark.createDataFrame([], "username string, division string")
    changes, grants, rejected = A.apply_grant_commands(commands, held, none)
    assert [tuple(r) for r in changes.collect()] == [(4, "page", " ", "home", "CONCEDIDO")]
    assert {tuple(r) for r in grants.collect()} == {("page", None, "home"), ("page", " ", "home")}
    assert sorted(r.id for r in rejected.collect()) == [1, 2, 3, 5]


def test_mark_found_is_idempotent(spark, tables):
    records = read_table(spark, tables, "records")
    attempts = read_table(spark, tables, "attempts")
    once = C.mark_found(records, attempts)
    twice = C.mark_found(once, attempts)
    assert sorted(map(tuple, once.select(*RECORD_COLUMNS).collect()), key=str) == sorted(
        map(tuple, twice.select(*RECORD_COLUMNS).collect()), key=str
    )


def test_upload_audit_rows_carry_the_summary(spark, tables):
    import json

    summary = {r["source_file"]: r.asDict() for r in plans_changes.ingest_summary(spark, tables).collect()}
    rows = plans_changes.append_audit_events(spark, tables).collect()
    assert len(rows) == len(summary)
    max_id = max(r["id"] for r in read_table(spark, tables, "audit_log").collect())
    assert sorted(r["id"] for r in rows) == list(range(max_id + 1, max_id + 1 + len(rows)))
    for r in rows:
        d = json.loads(r["details"])
        s = summary[d["origem"]]
        assert set(d) == {"origem", "total_linhas_validas", "linhas_ignoradas", "inseridos", "atualizados"}
        assert (d["total_linhas_validas"], d["linhas_ignoradas"], d["inseridos"], d["atualizados"]) == (
            s["valid_rows"], s["skipped_rows"], s["inserted"], s["updated"])
        assert (r["entity_type"], r["action"], r["created_by"], r["entity_id"]) == ("REGISTRO", "UPLOAD_PLANILHA", "carga.lote", None)
