"""Grant and entitlement operators on small hand-built tables.

The usernames, pages and divisions below are made up for the tests.
"""

import datetime as dt

from shelfspark.operators import access as A


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_check_page_access_rules(spark):
    users = _df(spark, [(1, "ana", 0, "X"), (2, "boss", 1, None), (3, "user7", 0, "Y")],
                "id long, username string, is_admin int, department string")
    grants = _df(spark, [("search", "ANA"), ("audit", "USER7"), ("search", "ghost")], "page string, username string")
    req = _df(spark, [("ana", "search"), ("ana", "audit"), ("boss", "audit"), ("user7", "audit"),
                      ("ghost", "search"), ("ana", "search")], "username string, page string")
    got = {(r.username, r.page): r.allowed for r in A.check_page_access(req, users, grants).collect()}
    assert got == {("ana", "search"): True, ("ana", "audit"): False, ("boss", "audit"): True,
                   ("user7", "audit"): True, ("ghost", "search"): False}


def test_allowed_divisions_and_visible_records(spark):
    users = _df(spark, [(1, "boss", 1, None), (2, "ana", 0, None), (3, "user7", 0, None)],
                "id long, username string, is_admin int, department string")
    dgrants = _df(spark, [("ana", " DIDOP"), ("ana", " DIDOP"), ("USER7", "DIJUD"), (None, "DIJUD"), ("ana", None)],
                  "username string, division string")
    records = _df(spark, [(1, " DIJUD "), (2, "DIDOP"), (3, "dipex"), (4, None), (5, " ")], "id long, division string")
    got = sorted(tuple(r) for r in A.allowed_divisions(users, dgrants, records).collect())
    assert got == [("ana", "DIDOP"), ("boss", "DIDOP"), ("boss", "DIJUD"), ("boss", "dipex")]
    ana = A.allowed_divisions(users, dgrants, records, only_username="ana")
    assert sorted(r.id for r in A.visible_records(records, ana).collect()) == [2]
    nobody = A.allowed_divisions(users, dgrants, records, only_username="nobody")
    assert A.visible_records(records, nobody).count() == 0


def test_grant_if_absent_and_revoke(spark):
    grants = _df(spark, [("search", "ana"), ("audit", "ana")], "page string, username string")
    adds = _df(spark, [("search", "ana"), ("search", "bob"), ("search", "bob")], "page string, username string")
    got = {(r.page, r.username): r.added for r in A.grant_if_absent(grants, adds).collect()}
    assert got == {("search", "ana"): False, ("audit", "ana"): False, ("search", "bob"): True}
    rem = _df(spark, [("audit", "ana"), ("audit", "zed")], "page string, username string")
    got = {(r.page, r.username): r.state for r in A.revoke_grants(grants, rem).collect()}
    assert got == {("search", "ana"): "kept", ("audit", "ana"): "removed", ("audit", "zed"): "absent"}


def test_reconcile_leaves_unscoped_users(spark):
    grants = _df(spark, [("search", "ana"), ("audit", "ana"), ("audit", "bob"), ("home", "cid")],
                 "page string, username string")
    desired = _df(spark, [("ana", "search"), ("ana", "insights")], "username string, page string")
    scopes = _df(spark, [("ana",), ("bob",)], "username string")
    got = {(r.page, r.username): r.state for r in A.reconcile_grants(grants, desired, scopes).collect()}
    assert got == {("search", "ana"): "kept", ("audit", "ana"): "removed", ("insights", "ana"): "added",
                   ("audit", "bob"): "removed", ("home", "cid"): "kept"}


def test_apply_commands_audits_only_real_changes(spark):
    log = _df(spark, [(1, "search", "x", "GRANT"), (2, "search", "x", "CONCEDIDO"), (3, "search", "x", "REMOVE"),
                      (4, "nope", "x", "GRANT"), (5, "DIVISAO:DIJUD", "x", "REMOVIDO"),
                      (6, "DIVISAO:didop", "x", "GRANT"), (7, "DIVISAO:DIPEX", "x", "CONCEDIDO")],
              "id long, page string, username string, action string")
    pg = _df(spark, [], "page string, username string")
    dg = _df(spark, [("x", "DIJUD")], "username string, division string")
    changes, new, rejected = A.apply_grant_commands(log, pg, dg)
    assert sorted(tuple(r) for r in changes.collect()) == [
        (1, "page", "x", "search", "CONCEDIDO"), (3, "page", "x", "search", "REMOVIDO"),
        (5, "division", "x", "DIJUD", "REMOVIDO"), (7, "division", "x", "DIPEX", "CONCEDIDO")]
    assert sorted(tuple(r) for r in new.collect()) == [("division", "x", "DIPEX")]
    assert sorted(r.id for r in rejected.collect()) == [4, 6]


def test_grant_all_targets_raw_divisions(spark):
    pg = _df(spark, [("home", "ana")], "page string, username string")
    dg = _df(spark, [], "username string, division string")
    recs = _df(spark, [("DIJUD",), (" dipex",), (" ",), (None,)], "division string")
    users = _df(spark, [("ana",)], "username string")
    got = A.grant_all(pg, dg, users, recs).collect()
    assert len(got) == len(A.PAGES) + 2
    assert {(r.kind, r.target) for r in got if r.kind == "division"} == {("division", "DIJUD"), ("division", " dipex")}
    assert [r.added for r in got if r.target == "home"] == [False]


def test_effective_pages_order(spark):
    users = _df(spark, [(1, "boss", 1, None), (2, "ana", 0, None)],
                "id long, username string, is_admin int, department string")
    grants = _df(spark, [("audit", "ANA"), ("permissions", "ana"), ("insights", "ana")], "page string, username string")
    got = sorted((r.username, r.pos, r.page) for r in A.effective_pages(users, grants).collect())
    assert [x for x in got if x[0] == "ana"] == [("ana", 1, "home"), ("ana", 2, "insights"), ("ana", 3, "audit")]
    assert [x[2] for x in got if x[0] == "boss"] == list(A.MENU_PAGES)


def test_grant_audit_ids_continue_the_log(spark):
    log = _df(spark, [(10,), (42,)], "id long")
    ch = _df(spark, [(5, "division", "ana", "DIJUD", "CONCEDIDO"), (3, "page", "ana", "home", "REMOVIDO")],
             "id long, kind string, username string, target string, action string")
    rows = A.append_grant_audit(log, ch, "boss", dt.datetime(2026, 6, 30, 12)).orderBy("id").collect()
    assert [(r.id, r.page, r.action) for r in rows] == [(43, "home", "REMOVIDO"), (44, "DIVISAO:DIJUD", "CONCEDIDO")]


def test_upsert_group_grants_last_update_wins(spark):
    current = _df(spark, [(1, "search", True), (1, "audit", True), (2, "home", False)],
                  "group_id int, page string, can_view boolean")
    updates = _df(spark, [(5, 1, "audit", False), (9, 1, "audit", True), (7, 1, "audit", False), (3, 3, "home", True)],
                  "seq long, group_id int, page string, can_view boolean")
    got = sorted(tuple(r) for r in A.upsert_group_grants(current, updates).collect())
    assert got == [(1, "audit", True), (1, "search", True), (2, "home", False), (3, "home", True)]


def test_null_keys_stay_one_pair(spark):
    log = _df(spark, [(1, "DIVISAO:DIJUD", None, "GRANT")], "id long, page string, username string, action string")
    pg = _df(spark, [], "page string, username string")
    dg = _df(spark, [(None, "DIJUD"), (None, "DIJUD")], "username string, division string")
    got = [tuple(r) for r in A.replay_grant_audit(log, pg, dg).collect()]
    assert got == [("division", None, "DIJUD", True, True)]
    st = A.revoke_grants(dg, _df(spark, [(None, "DIJUD")], "username string, division string"), keys=("username", "division"))
    assert [tuple(r) for r in st.collect()] == [(None, "DIJUD", "removed")]


def test_more_divisions_than_one_task_should_hold(spark):
    from pyspark.sql import functions as F

    from shelfspark.operators import access

    users = spark.createDataFrame([("ana", 1), ("bia", 0)], "username string, is_admin int")
    records = spark.range(120_000).select(F.concat(F.lit("D"), "id").alias("division"))
    grants = spark.createDataFrame([("bia", " D1 ")], "username string, division string")
    got = access.allowed_divisions(users, grants, records).groupBy("username").count().collect()
    assert {r[0]: r[1] for r in got} == {"ana": 120_000, "bia": 1}
