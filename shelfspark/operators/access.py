"""Access control: page and division entitlements, grant changes and audits.

Grants are two sets of pairs: ``page_grants (page, username)`` and
``division_grants (username, division)``. Every change operator works on whole
tables of requests and returns the new grant set plus the list of real changes,
so the grant audit can be written from the changes alone.

Pairs in the grant tables compare exactly. Page checks, however, match the
grant's username to the user's ignoring case, as the application always did;
division checks do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..functions.rules import DIVISIONS, MENU_PAGES, PAGES, grant_target, split_grant_target
from ..functions.text import division_key, trimmed_or_null
from .common import join_null_safe, number_rows, running_totals, top_k

GRANTED, REMOVED = "CONCEDIDO", "REMOVIDO"
GRANT_ACTIONS = ("CONCEDIDO", "GRANT")
REMOVE_ACTIONS = ("REMOVIDO", "REMOVE")
DIVISION_PARTS = 16

# The page that a logged action needs; the permissions page is for administrators only.
ADMIN_PAGE = "permissions"
PAGE_OF_ACTION = {
    "UPLOAD_PLANILHA": "inserir_dados", "INSERIR_OU_ATUALIZAR_MANUAL": "inserir_dados",
    "EDITAR_REGISTRO": "editar_registro", "REGISTRAR_TENTATIVA": "editar_registro",
    "CONCEDER_PERMISSAO": ADMIN_PAGE, "REMOVER_PERMISSAO": ADMIN_PAGE,
}


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _page_holders(page_grants: DataFrame) -> DataFrame:
    """Distinct (page, lower-cased username) pairs, for case-insensitive checks."""
    return page_grants.select("page", F.lower("username").alias("_lu")).distinct()


def _with_all_divisions(people: DataFrame, records: DataFrame, key: Column, name: str) -> DataFrame:
    """Every row of ``people`` with every distinct division of the catalogue.

    The divisions are dealt into parts by hash, which spread over the tasks of an equi-join.
    """
    divisions = records.select(key.alias(name)).where(F.col(name).isNotNull()).distinct()
    parts = F.explode(F.sequence(F.lit(0), F.lit(DIVISION_PARTS - 1)))
    dealt = divisions.withColumn("_part", F.pmod(F.hash(name), F.lit(DIVISION_PARTS)))
    return people.withColumn("_part", parts).join(dealt, "_part").drop("_part")


# ------------------------------------------------------------------ checks
def check_page_access(requests: DataFrame, users: DataFrame, page_grants: DataFrame) -> DataFrame:
    """Allowed when the requesting username is a user (exactly) who is an admin
    or holds the page; unknown usernames are denied."""
    req = requests.select("username", "page").distinct()
    u = users.select("username", "is_admin")
    g = _page_holders(page_grants).withColumnRenamed("page", "_gp")
    j = req.join(u, "username", "left").join(
        g, (F.col("page") == F.col("_gp")) & (F.lower(F.col("username")) == F.col("_lu")), "left"
    )
    allowed = F.col("is_admin").isNotNull() & ((F.col("is_admin") == 1) | F.col("_lu").isNotNull())
    return j.select("username", "page", allowed.alias("allowed"))


def users_with_access(users: DataFrame, page_grants: DataFrame) -> DataFrame:
    holders = page_grants.select(F.lower("username").alias("_lu")).distinct()
    j = users.select("username", "is_admin").join(holders, F.lower(F.col("username")) == F.col("_lu"), "left")
    return j.select("username", ((F.col("is_admin") == 1) | F.col("_lu").isNotNull()).alias("has_access"))


def allowed_divisions(
    users: DataFrame, division_grants: DataFrame, records: DataFrame, only_username: str | None = None
) -> DataFrame:
    """Divisions each user may open: admins get every trimmed non-blank
    division in the catalogue, others their trimmed grants (exact username)."""
    u = users if only_username is None else users.where(F.col("username") == only_username)
    admins = _with_all_divisions(u.where(F.col("is_admin") == 1).select("username"), records, division_key(), "division")
    others = u.where(F.col("is_admin") != 1).select("username")
    grants = division_grants.select("username", division_key().alias("division")).where(
        F.col("division").isNotNull()
    )
    granted = grants.join(others, "username", "left_semi")
    return admins.unionByName(granted).distinct()


def visible_records(records: DataFrame, allowed: DataFrame) -> DataFrame:
    """Row-level security: records whose trimmed division is one the user may see.

    ``allowed`` is one user's division list.
    """
    divs = allowed.select(F.col("division").alias("_div")).distinct()
    return records.join(divs, division_key() == F.col("_div"), "left_semi")


def effective_pages(users: DataFrame, page_grants: DataFrame) -> DataFrame:
    """Each user's menu: home always, permissions for admins only, every other
    entry for admins or holders of the page."""
    menu = F.posexplode(_str_array(MENU_PAGES))
    u = users.select("username", "is_admin", menu.alias("_mpos", "page"))
    g = _page_holders(page_grants).withColumnRenamed("page", "_gp")
    j = u.join(g, (F.col("page") == F.col("_gp")) & (F.lower("username") == F.col("_lu")), "left")
    admin = F.col("is_admin") == 1
    keep = (
        F.when(F.col("page") == "home", True)
        .when(F.col("page") == "permissions", admin)
        .otherwise(admin | F.col("_lu").isNotNull())
    )
    kept = j.where(keep).select("username", "_mpos", "page")
    # A menu has at most nine entries, so numbering per user is a tiny window.
    w = Window.partitionBy("username").orderBy("_mpos")
    return kept.select("username", F.row_number().over(w).cast("int").alias("pos"), "page")


def access_matrix(users: DataFrame, page_grants: DataFrame, division_grants: DataFrame) -> DataFrame:
    """One row per user, a boolean per page and per division (exact grants only)."""
    pages = (
        page_grants.where(F.col("page").isin(*PAGES))
        .groupBy("username").pivot("page", list(PAGES)).agg(F.count(F.lit(1)))
    )
    divs = (
        division_grants.where(F.col("division").isin(*DIVISIONS))
        .withColumn("_d", F.concat(F.lit("div_"), F.lower("division")))
        .groupBy("username").pivot("_d", [f"div_{d.lower()}" for d in DIVISIONS]).agg(F.count(F.lit(1)))
    )
    j = users.select("username").join(pages, "username", "left").join(divs, "username", "left")
    flags = [F.coalesce(F.col(p) > 0, F.lit(False)).alias(p) for p in PAGES]
    flags += [F.coalesce(F.col(f"div_{d.lower()}") > 0, F.lit(False)).alias(f"div_{d.lower()}") for d in DIVISIONS]
    return j.select("username", *flags)


def grants_by_page(page_grants: DataFrame) -> DataFrame:
    """For each page, its distinct holders sorted in code-point order."""
    return page_grants.groupBy("page").agg(F.sort_array(F.collect_set("username")).alias("usernames"))


# ------------------------------------------------------------------ changes
def grant_if_absent(grants: DataFrame, additions: DataFrame, keys=("page", "username")) -> DataFrame:
    """Idempotent union; ``added`` marks pairs that were not there before."""
    keys = list(keys)
    g = grants.select(*keys).distinct()
    a = additions.select(*keys).distinct().join(g, keys, "left_anti")
    return g.withColumn("added", F.lit(False)).unionByName(a.withColumn("added", F.lit(True)))


def revoke_grants(grants: DataFrame, removals: DataFrame, keys=("page", "username")) -> DataFrame:
    """State per pair: 'removed' (held and requested), 'kept', or 'absent'
    (requested but never held). The new grants are the 'kept' rows."""
    keys = list(keys)
    g = grants.select(*keys).distinct().withColumn("_held", F.lit(True))
    r = removals.select(*keys).distinct().withColumn("_req", F.lit(True))
    j = join_null_safe(g, r, keys, "full_outer")
    state = F.when(F.col("_held") & F.col("_req"), "removed").when(F.col("_held"), "kept").otherwise("absent")
    return j.select(*keys, state.alias("state"))


def grant_commands(grant_audit: DataFrame) -> DataFrame:
    """Decode grant-audit rows as commands: kind, target, and ``grant`` (true
    for a grant, false for a removal, NULL for an unknown action)."""
    kind, target = split_grant_target("page")
    grant = F.when(F.col("action").isin(*GRANT_ACTIONS), True).when(F.col("action").isin(*REMOVE_ACTIONS), False)
    return grant_audit.select("id", kind.alias("kind"), "username", target.alias("target"), grant.alias("grant"))


def current_grant_pairs(page_grants: DataFrame, division_grants: DataFrame) -> DataFrame:
    """Both grant tables as distinct (kind, username, target) triples."""
    p = page_grants.select(F.lit("page").alias("kind"), "username", F.col("page").alias("target"))
    d = division_grants.select(F.lit("division").alias("kind"), "username", F.col("division").alias("target"))
    return p.unionByName(d).distinct()


_KEY = ["kind", "username", "target"]


def apply_grant_commands(
    commands: DataFrame, page_grants: DataFrame, division_grants: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply grant and remove commands in id order to both grant tables.

    Returns ``(changes, new_grants, rejected)``. A command changes state only
    when it grants an absent pair or removes a present one; one without a username,
    a known action or a known target is rejected. Instead of a window
    per pair (one task per pair, however many commands it has), commands are
    numbered per pair with the range-sorted ``number_rows`` and each is joined
    1:1 to its predecessor.
    """
    cmds = grant_commands(commands)
    valid_target = F.when(F.col("kind") == "division", F.col("target").isin(*DIVISIONS)).otherwise(
        F.col("target").isin(*PAGES)
    )
    ok = valid_target & F.col("grant").isNotNull() & (F.col("username") != "")
    valid = cmds.where(ok)
    rejected = cmds.where(~F.coalesce(ok, F.lit(False)))
    current = current_grant_pairs(page_grants, division_grants)
    numbered = number_rows(valid, [F.asc("id")], partition_by=_KEY, name="_n")
    prev = numbered.select(*_KEY, (F.col("_n") + 1).alias("_n"), F.col("grant").alias("_prev"))
    held = current.withColumn("_held", F.lit(True))
    j = join_null_safe(numbered, prev, _KEY + ["_n"], "left")
    j = join_null_safe(j, held, _KEY, "left")
    before = F.when(F.col("_n") == 1, F.coalesce(F.col("_held"), F.lit(False))).otherwise(F.col("_prev"))
    changes = j.where(F.col("grant") != before).select(
        "id", *_KEY, F.when(F.col("grant"), GRANTED).otherwise(REMOVED).alias("action")
    )
    last = valid.groupBy(*_KEY).agg(F.max_by("grant", "id").alias("_final"))
    untouched = join_null_safe(current, last, _KEY, "left_anti")
    new_grants = untouched.unionByName(last.where("_final").select(*_KEY))
    return changes, new_grants, rejected


def replay_grant_audit(grant_audit: DataFrame, page_grants: DataFrame, division_grants: DataFrame) -> DataFrame:
    """Grant state implied by the whole audit log (last command per pair wins,
    unvalidated) against the current grant tables."""
    cmds = grant_commands(grant_audit).where(F.col("grant").isNotNull())
    last = cmds.groupBy(*_KEY).agg(F.max_by("grant", "id").alias("_g")).where("_g")
    in_log = last.select(*_KEY, F.lit(True).alias("in_log"))
    cur = current_grant_pairs(page_grants, division_grants).withColumn("in_current", F.lit(True))
    j = join_null_safe(in_log, cur, _KEY, "full_outer")
    return j.select(
        *_KEY, F.coalesce("in_log", F.lit(False)).alias("in_log"), F.coalesce("in_current", F.lit(False)).alias("in_current")
    )


def grant_all(
    page_grants: DataFrame, division_grants: DataFrame, usernames: DataFrame, records: DataFrame
) -> DataFrame:
    """Give every listed user all pages and every raw non-blank division value."""
    raw_div = F.when(trimmed_or_null("division").isNotNull(), F.col("division"))
    listed = usernames.select("username").distinct()
    pages = listed.select(F.lit("page").alias("kind"), "username", F.explode(_str_array(PAGES)).alias("target"))
    divs = _with_all_divisions(listed, records, raw_div, "target").select(F.lit("division").alias("kind"), "username", "target")
    current = current_grant_pairs(page_grants, division_grants)
    new = pages.unionByName(divs).join(current, _KEY, "left_anti")
    return current.withColumn("added", F.lit(False)).unionByName(new.withColumn("added", F.lit(True)))


def bulk_division_change(
    users: DataFrame, division_grants: DataFrame, matching: DataFrame, division: str, grant: bool = True
) -> DataFrame:
    """Grant (or revoke) one division for every user in ``matching``.

    Result: the distinct grant pairs after the change; ``changed`` marks pairs
    added now (grant) or, for a revocation, pairs removed now (listed with
    ``changed`` true and no longer held).
    """
    current = division_grants.select("username", "division").distinct()
    req = matching.select("username").distinct().withColumn("division", F.lit(division))
    if grant:
        new = req.join(current, ["username", "division"], "left_anti")
        return current.withColumn("changed", F.lit(False)).unionByName(new.withColumn("changed", F.lit(True)))
    st = revoke_grants(current, req, keys=("username", "division"))
    return st.where(F.col("state") != "absent").select(
        "username", "division", (F.col("state") == "removed").alias("changed")
    )


def reconcile_grants(page_grants: DataFrame, desired: DataFrame, scopes: DataFrame) -> DataFrame:
    """Make each scoped user's page grants equal their desired set (an empty set
    revokes all); unscoped users keep theirs. State per pair: kept, added, removed."""
    before = page_grants.select("page", "username").distinct()
    scope = scopes.select("username").distinct()
    scoped = before.join(scope, "username", "left_semi").withColumn("_b", F.lit(True))
    unscoped = before.join(scope, "username", "left_anti")
    want = desired.select("page", "username").distinct().join(scope, "username", "left_semi").withColumn("_w", F.lit(True))
    j = scoped.join(want, ["page", "username"], "full_outer")
    state = F.when(F.col("_b") & F.col("_w"), "kept").when(F.col("_b"), "removed").otherwise("added")
    kept = unscoped.select("page", "username", F.lit("kept").alias("state"))
    return kept.unionByName(j.select("page", "username", state.alias("state")))


def append_grant_audit(
    grant_audit: DataFrame, changes: DataFrame, actor: str, now: dt.datetime, order_col: str = "id"
) -> DataFrame:
    """New grant-audit rows for ``changes (order, kind, username, target, action)``.

    Ids continue above the log's current maximum in the changes' order; the
    maximum is a scalar subquery, not a join.
    """
    max_id = grant_audit.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    numbered = number_rows(changes, [F.asc(order_col)], name="_n")
    return numbered.select(
        (max_id + F.col("_n")).cast("long").alias("id"),
        grant_target("kind", "target").alias("page"),
        "username",
        "action",
        F.lit(actor).alias("changed_by"),
        ts_lit(now).alias("changed_at"),
    )


def recent_grant_changes(grant_audit: DataFrame, k: int = 500) -> DataFrame:
    kind, target = split_grant_target("page")
    rows = grant_audit.select(
        "id", kind.alias("target_kind"), target.alias("target"), "username", "action", "changed_by", "changed_at",
    )
    ranked = top_k(rows, [F.desc("changed_at"), F.desc("id")], k, name="pos")
    return ranked.select(F.col("pos").cast("int"), "id", "target_kind", "target", "username", "action", "changed_by", "changed_at")


def upsert_group_grants(group_grants: DataFrame, updates: DataFrame) -> DataFrame:
    """Set or insert ``can_view`` per (group_id, page); the last update by
    ``seq`` wins, other pairs are kept."""
    last = updates.groupBy("group_id", "page").agg(
        F.max_by("can_view", "seq").alias("_v"), F.lit(True).alias("_updated")
    )
    j = group_grants.join(last, ["group_id", "page"], "full_outer")
    value = F.when(F.col("_updated"), F.col("_v")).otherwise(F.col("can_view"))
    return j.select("group_id", "page", value.alias("can_view"))



def access_review(
    users: DataFrame, page_grants: DataFrame, division_grants: DataFrame, audit_log: DataFrame, as_of: dt.date, days: int = 180
) -> DataFrame:
    """Every account that exists or is named by a grant (ignoring case), with what
    it may see, when it last acted, and its state: 'unknown_user' (grants only),
    'no_access', 'dormant' (no action in the ``days`` before ``as_of``) or 'active'."""
    name = F.lower("username").alias("username")
    none = F.lit(None)
    named = (
        users.select(name, F.coalesce(F.col("is_admin") == 1, F.lit(False)).alias("admin"), none.cast("string").alias("page"), none.cast("string").alias("division"))
        .unionByName(page_grants.select(name, "page"), allowMissingColumns=True)
        .unionByName(division_grants.select(name, F.upper(division_key()).alias("division")), allowMissingColumns=True)
    )
    accounts = named.where("username != ''").groupBy("username").agg(
        F.bool_or("admin").alias("admin"), F.count_distinct("page").alias("pages"), F.count_distinct("division").alias("divisions")
    )
    last = audit_log.groupBy(F.lower("created_by").alias("username")).agg(F.max("created_at").alias("last_action_at"))
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    is_admin = F.coalesce("admin", F.lit(False))
    state = (
        F.when(F.col("admin").isNull(), "unknown_user")
        .when(~is_admin & (F.col("pages") + F.col("divisions") == 0), "no_access")
        .when(F.coalesce(F.col("last_action_at") < ts_lit(since), F.lit(True)), "dormant")
        .otherwise("active")
    )
    return accounts.join(last, "username", "left").select(
        "username", is_admin.alias("is_admin"), "pages", "divisions", "last_action_at", state.alias("state")
    )


def audit_grant_commands(commands: DataFrame, page_grants: DataFrame, division_grants: DataFrame) -> DataFrame:
    """What became of every grant command, and the action each log records for it.

    The grant log gets every valid command, changed or not; the system log gets
    the page grants that changed something."""
    changes, _, rejected = apply_grant_commands(commands, page_grants, division_grants)
    done = changes.select("id", F.lit("changed").alias("_done")).unionByName(rejected.select("id", F.lit("rejected").alias("_done")))
    outcome = F.coalesce("_done", F.lit("unchanged"))
    entry = lambda granted, removed: F.when(F.col("grant"), granted).otherwise(removed)
    return grant_commands(commands).join(done, "id", "left").select(
        "id", "kind", outcome.alias("outcome"),
        F.when(outcome != "rejected", entry(GRANTED, REMOVED)).alias("grant_entry"),
        F.when((outcome == "changed") & (F.col("kind") == "page"), entry("CONCEDER_PERMISSAO", "REMOVER_PERMISSAO")).alias("system_entry"),
    )


def actions_without_access(audit_log: DataFrame, grant_audit: DataFrame, users: DataFrame) -> DataFrame:
    """Logged actions of people who could not open the page they needed at that
    moment, with the reason.

    Names match ignoring case, and a grant to any spelling of a name counts. Each
    spelling is granted and removed by itself, so what is added up over time is
    how many spellings hold the page.
    """
    accounts = users.groupBy(F.lower("username").alias("_user")).agg(F.bool_or(F.col("is_admin") == 1).alias("_admin"))
    page = F.create_map(*[F.lit(x) for pair in PAGE_OF_ACTION.items() for x in pair])[F.col("action")]
    actions = audit_log.select("id", "created_by", "created_at", page.alias("page"), F.lower("created_by").alias("_user"))
    actions = actions.where(F.col("page").isNotNull()).join(accounts.withColumn("_known", F.lit(True)), "_user", "left")
    actions = actions.where(~F.coalesce("_admin", F.lit(False)))
    by_grant = F.col("_user").isNotNull() & (F.col("page") != ADMIN_PAGE)

    granted = F.col("action").isin(*GRANT_ACTIONS)
    log = grant_audit.where(F.col("page").isin(*PAGE_OF_ACTION.values()) & F.col("action").isin(*GRANT_ACTIONS, *REMOVE_ACTIONS))
    log = log.select("page", "username", F.col("changed_at").alias("created_at"), "id", granted.cast("int").alias("_given"))
    earlier = F.lag("_given", 1, 0).over(Window.partitionBy("page", "username").orderBy("created_at", "id"))
    changes = log.select("page", F.lower("username").alias("_user"), "created_at", "_given", (F.col("_given") - earlier).alias("_holders"))

    # At equal times, changes come before actions.
    events = changes.withColumn("_acts", F.lit(0)).unionByName(
        actions.where(by_grant).select("*", F.lit(1).alias("_acts"), F.lit(0).alias("_given"), F.lit(0).alias("_holders")), allowMissingColumns=True)
    events = running_totals(events, ["_user", "page"], "created_at", ["created_at", "_acts"], ["_given", "_holders"])
    refused = events.where("_acts = 1 and _holders_so_far = 0").unionByName(actions.where(~by_grant), allowMissingColumns=True)
    reason = (
        F.when(F.col("_known").isNull(), "unknown_user").when(F.col("page") == ADMIN_PAGE, "not_admin")
        .when(F.col("_given_so_far") > 0, "revoked").otherwise("never_granted")
    )
    return refused.select("id", "created_by", "created_at", "page", reason.alias("reason"))
