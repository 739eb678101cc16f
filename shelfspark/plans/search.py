"""Ready-to-run search, lookup and paging jobs with their default requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import access as A
from ..operators import search as S
from ..sources.tables import RECORD_COLUMNS, read_table

# Default requests of the packaged jobs, as a user would type them in the forms.
CASE_FILE_FILTERS = {"card": "5", "number": "/198", "ref": "", "parent_ref": ""}
CASE_FILE_PAGE = 3
AUDIT_FILTERS = {
    "q": "caixa", "entity_type": "tentativa", "action": "", "actor": "carga",
    "date_from": dt.date(2026, 1, 1), "date_to": dt.date(2026, 3, 31),
}
AUDIT_PAGE = 2
USER_FILTERS = {"name": "ra", "department": "divisão"}
USER_PAGE = 2


def division_search(spark: SparkSession, tables_dir: str, division="DIPEX", column="notation", term="caixa 1_,") -> DataFrame:
    """One division's records whose chosen column contains the term, newest first, at most 2,000."""
    return S.division_search(read_table(spark, tables_dir, "records"), division, column, term)


def search_any_column(spark: SparkSession, tables_dir: str, division="DIJUD", term="ação") -> DataFrame:
    """One division's records with the term in any of seven text columns, newest first, capped."""
    return S.search_any_column(read_table(spark, tables_dir, "records"), division, term)


def division_listing(spark: SparkSession, tables_dir: str, division="DIJUD") -> DataFrame:
    """Every record of one division (trimmed, case-sensitive), newest id first, numbered."""
    return S.division_listing(read_table(spark, tables_dir, "records"), division)


def visible_records(spark: SparkSession, tables_dir: str, username="sala.consulta") -> DataFrame:
    """The records one user may see through their division grants (admins see all)."""
    records = read_table(spark, tables_dir, "records")
    allowed = A.allowed_divisions(
        read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "division_grants"), records,
        only_username=username,
    )
    return A.visible_records(records, allowed).select(*RECORD_COLUMNS)


def search_case_files(spark: SparkSession, tables_dir: str, filters=None) -> DataFrame:
    """Case-file cards matching up to four substring filters."""
    return S.search_case_files(read_table(spark, tables_dir, "case_files"), **(filters or CASE_FILE_FILTERS))


def case_file_page(spark: SparkSession, tables_dir: str, filters=None, page_no=CASE_FILE_PAGE, size=20) -> DataFrame:
    """One page of the filtered case-file cards, numbered by card id."""
    return S.case_file_page(read_table(spark, tables_dir, "case_files"), filters or CASE_FILE_FILTERS, page_no, size)


def case_file_page_totals(spark: SparkSession, tables_dir: str, filters=None, page_no=CASE_FILE_PAGE, size=20) -> DataFrame:
    """Filtered case-file total, page count and next-page flag."""
    rows = S.search_case_files(read_table(spark, tables_dir, "case_files", ["card_id", "case_number", "ref_id", "parent_ref_id"]), **(filters or CASE_FILE_FILTERS))
    return S.page_totals(rows, page_no, size, min_pages=0)


def missing_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case-file card whose notes say it was not located."""
    return S.missing_case_files(read_table(spark, tables_dir, "case_files"))


def search_audit(spark: SparkSession, tables_dir: str, filters=None) -> DataFrame:
    """Audit-log rows matching free text, type, action, actor and a day range."""
    return S.search_audit(read_table(spark, tables_dir, "audit_log"), **(filters or AUDIT_FILTERS))


def audit_page(spark: SparkSession, tables_dir: str, filters=None, page_no=AUDIT_PAGE, size=25) -> DataFrame:
    """One page of the filtered audit log, newest first."""
    return S.audit_page(read_table(spark, tables_dir, "audit_log"), filters or AUDIT_FILTERS, page_no, size)


def audit_page_totals(spark: SparkSession, tables_dir: str, filters=None, page_no=AUDIT_PAGE, size=25) -> DataFrame:
    """Filtered audit total, page count (at least 1) and next-page flag."""
    rows = S.search_audit(read_table(spark, tables_dir, "audit_log"), **(filters or AUDIT_FILTERS))
    return S.page_totals(rows, page_no, size, min_pages=1)


def audit_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entity types and actions of the whole audit log, sorted."""
    return S.audit_facets(read_table(spark, tables_dir, "audit_log", ["entity_type", "action"]))


def search_legacy(spark: SparkSession, tables_dir: str, table="codes_dijud", field="title", term="inventário") -> DataFrame:
    """Substring search in one legacy code table; first 50 by id."""
    return S.search_legacy(read_table(spark, tables_dir, "legacy_codes"), table, field, term)


def _edits(spark: SparkSession, tables_dir: str, form: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_edits").where(F.col("form") == form)


def lookup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every edit addressed by code to the record holding that code."""
    probes = _edits(spark, tables_dir, "edit_by_code").select("seq", "code")
    return S.lookup_exact(read_table(spark, tables_dir, "records", ["id", "code"]), probes)


def lookup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every manual entry to the newest record by code or notation."""
    probes = _edits(spark, tables_dir, "manual_entry").select("seq", "code", "notation")
    return S.lookup_latest(read_table(spark, tables_dir, "records", ["id", "code", "notation"]), probes)


def attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's counted search attempts, newest first, numbered per record."""
    return S.attempt_history(read_table(spark, tables_dir, "attempts"), read_table(spark, tables_dir, "records", ["id"]))


def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users by username, missing departments shown as ''."""
    return S.user_directory(read_table(spark, tables_dir, "users"))


def department_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty departments, sorted."""
    return S.department_list(read_table(spark, tables_dir, "users", ["department"]))


def user_page(spark: SparkSession, tables_dir: str, filters=None, page_no=USER_PAGE, size=25) -> DataFrame:
    """One page of users filtered by name and department, clamped to existing pages."""
    f = filters or USER_FILTERS
    return S.user_page(read_table(spark, tables_dir, "users"), f["name"], f["department"], page_no, size)


def missing_under_other_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing documents that another entry, under a different code and wording, shows as located."""
    return S.missing_under_other_entry(read_table(spark, tables_dir, "records"))
