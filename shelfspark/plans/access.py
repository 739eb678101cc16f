"""Ready-to-run access-control jobs: entitlements, menus and grant changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import access as A
from ..operators import search as S
from ..sources.tables import read_table

ADMIN_ACTOR = "acervo.admin"
CHANGE_TIME = dt.datetime(2026, 6, 30, 12, 0, 0)
BULK_FILTERS = {"name": "ra", "department": "divisão"}
BULK_DIVISION = "DIDAS"


def users_with_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user with a flag: admin or holder of at least one page grant."""
    return A.users_with_access(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "page_grants"))


def allowed_divisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divisions each user may open on the division dashboards."""
    return A.allowed_divisions(
        read_table(spark, tables_dir, "users"),
        read_table(spark, tables_dir, "division_grants"),
        read_table(spark, tables_dir, "records", ["division"]),
    )


def effective_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's menu entries in menu order."""
    return A.effective_pages(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "page_grants"))


def access_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with a boolean per page and per division, from explicit grants."""
    return A.access_matrix(
        read_table(spark, tables_dir, "users"),
        read_table(spark, tables_dir, "page_grants"),
        read_table(spark, tables_dir, "division_grants"),
    )


def grants_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the sorted list of users holding it."""
    return A.grants_by_page(read_table(spark, tables_dir, "page_grants"))


def recent_grant_changes(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The latest k grant changes, with page and division targets told apart."""
    return A.recent_grant_changes(read_table(spark, tables_dir, "grant_audit"), k)


def _grant_change_run(spark: SparkSession, tables_dir: str):
    return A.apply_grant_commands(
        read_table(spark, tables_dir, "grant_audit"),
        read_table(spark, tables_dir, "page_grants"),
        read_table(spark, tables_dir, "division_grants"),
    )


def apply_grant_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the grant log's commands, in id order, over the current grants and
    report the commands that really changed something."""
    changes, _new, _rejected = _grant_change_run(spark, tables_dir)
    return changes


def append_grant_audit(spark: SparkSession, tables_dir: str, actor=ADMIN_ACTOR, now=CHANGE_TIME) -> DataFrame:
    """Grant-audit rows for the changes ``apply_grant_commands`` makes."""
    changes, _new, _rejected = _grant_change_run(spark, tables_dir)
    return A.append_grant_audit(read_table(spark, tables_dir, "grant_audit", ["id"]), changes, actor, now)


def replay_grant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grant state implied by replaying the whole grant log, against the current grants."""
    return A.replay_grant_audit(
        read_table(spark, tables_dir, "grant_audit"),
        read_table(spark, tables_dir, "page_grants"),
        read_table(spark, tables_dir, "division_grants"),
    )


def bulk_division_change(
    spark: SparkSession, tables_dir: str, filters=None, division=BULK_DIVISION, grant: bool = True
) -> DataFrame:
    """Grant (or revoke) one division for every user matching name and department filters."""
    f = filters or BULK_FILTERS
    users = read_table(spark, tables_dir, "users")
    matching = S.users_filtered(users, f["name"], f["department"])
    return A.bulk_division_change(users, read_table(spark, tables_dir, "division_grants"), matching, division, grant)


def upsert_group_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups' page grants after all logged changes; the last change of a group and page wins."""
    return A.upsert_group_grants(
        read_table(spark, tables_dir, "group_grants"), read_table(spark, tables_dir, "group_grant_updates"))


def access_review(spark: SparkSession, tables_dir: str, as_of=CHANGE_TIME.date()) -> DataFrame:
    """Who holds access: grants that name nobody, and accounts that have not acted for half a year."""
    return A.access_review(
        *[read_table(spark, tables_dir, t) for t in ("users", "page_grants", "division_grants")],
        read_table(spark, tables_dir, "audit_log", ["created_by", "created_at"]), as_of)


def audit_grant_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each grant command changed anything, and the entries both logs owe it."""
    return A.audit_grant_commands(*[read_table(spark, tables_dir, t) for t in ("grant_audit", "page_grants", "division_grants")])


def actions_without_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged actions by people who had no access to the page they needed at that moment."""
    return A.actions_without_access(
        read_table(spark, tables_dir, "audit_log", ["id", "created_at", "created_by", "action"]),
        read_table(spark, tables_dir, "grant_audit"), read_table(spark, tables_dir, "users"))
