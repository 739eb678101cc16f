"""Ready-to-run report jobs over a folder of catalogue tables.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
lazy DataFrame. ``as_of`` fixes the reporting date so that a report is a pure
function of its input tables (the defaults match the end of the catalogue's
current data period).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..sources.tables import read_table

REPORT_DATE = dt.date(2026, 6, 30)

_REC = "records"


def _records(spark: SparkSession, d: str, *cols: str) -> DataFrame:
    return read_table(spark, d, _REC, cols or None)


def monthly_intake(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Located and missing records inserted in each of the last 12 months."""
    return R.monthly_intake(_records(spark, tables_dir, "inserted_at", "located"), as_of)


def note_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue size, records whose notes say they were not located, and that share in percent."""
    return R.note_kpis(_records(spark, tables_dir, "notes"))


def count_divisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct divisions the catalogue uses (trimmed, case kept, blanks ignored)."""
    return R.count_divisions(_records(spark, tables_dir, "division"))


def missing_rate_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division value as stored: note-missing count, total and percentage."""
    return R.missing_rate_by_division(_records(spark, tables_dir, "division", "notes"))


def missing_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note-missing records per registration date; dates with none missing show 0."""
    return R.missing_by_date(_records(spark, tables_dir, "registered_on", "notes"))


def top_notations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent notations as stored (blank ones ignored)."""
    return R.top_notations(_records(spark, tables_dir, "notation"), k)


def top_missing_divisions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k division values with most note-missing records."""
    return R.top_missing_divisions(_records(spark, tables_dir, "division", "notes"), k)


def flag_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue size, located records, records not flagged located, and that share."""
    return R.flag_kpis(_records(spark, tables_dir, "located"))


def daily_attempts(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """All and successful searches per day over the 60 days ending at as_of, zero-filled."""
    return R.daily_attempts(read_table(spark, tables_dir, "attempts"), as_of)


def top_divisions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest divisions after trimming and upper-casing, with located and missing counts."""
    return R.top_divisions(_records(spark, tables_dir, "division", "located"), k)


def finds_this_month(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Records located during the calendar month of as_of, newest first, at most 200."""
    return R.finds_this_month(read_table(spark, tables_dir, _REC), as_of)


def home_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview: both missing rules side by side and the division count."""
    return R.home_summary(_records(spark, tables_dir, "notes", "located", "division"))


def division_flag_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division: total, located, flag-missing and the missing percentage."""
    return R.division_flag_kpis(_records(spark, tables_dir, "division", "located"))


def division_daily_intake(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per division and insertion day over the trailing year: located and missing counts."""
    return R.division_daily_intake(_records(spark, tables_dir, "division", "located", "inserted_at"), as_of)


def division_daily_finds(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per division and location date over the trailing year: records found."""
    return R.division_daily_finds(_records(spark, tables_dir, "division", "located", "located_on"), as_of)


def division_note_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division: total, records whose note is exactly 'Não localizado', the rest and the share."""
    return R.division_note_cards(_records(spark, tables_dir, "division", "notes"))


def division_note_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division: located against note-missing records."""
    return R.division_note_split(_records(spark, tables_dir, "division", "notes"))


def division_missing_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division and registration date: note-missing records."""
    return R.division_missing_by_date(_records(spark, tables_dir, "division", "registered_on", "notes"))


def division_top_notations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per division: the k most frequent notations ('Sem notação' for none)."""
    return R.division_top_notations(_records(spark, tables_dir, "division", "notation"), k)


def division_recent_finds(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per division: every record found in the trailing year, newest first, numbered."""
    return R.division_recent_finds(read_table(spark, tables_dir, _REC), as_of)


def division_daily_attempts(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Per division and day over the trailing year: searches on its records and successes."""
    return R.division_daily_attempts(
        read_table(spark, tables_dir, "attempts"), _records(spark, tables_dir, "id", "division"), as_of
    )


def division_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division: flag, note and exact-note counts plus all-time searches on its records."""
    return R.division_overview(
        _records(spark, tables_dir, "id", "division", "located", "notes"),
        read_table(spark, tables_dir, "attempts", ["id", "record_id", "status"]),
    )


def missing_with_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records not flagged located, with how often and how recently they were searched."""
    return R.missing_with_attempts(
        _records(spark, tables_dir, "id", "code", "division", "located"),
        read_table(spark, tables_dir, "attempts", ["id", "record_id", "status", "created_at"]),
    )


def publication_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published, unpublished and unknown entries of the legacy catalogue, with shares."""
    return R.publication_split(read_table(spark, tables_dir, "legacy_codes", ["published"]))


def missing_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chosen division's share of all note-missing records, plus their subtotal."""
    return R.missing_share(_records(spark, tables_dir, "division", "notes"))


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing case-file cards as a rate of the legacy catalogue and of the case-file index."""
    return R.catalogue_coverage(
        read_table(spark, tables_dir, "case_files", ["notes"]),
        read_table(spark, tables_dir, "legacy_codes", ["id"]),
    )


def case_file_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-file cards in total and missing, with the percentage, over the whole index."""
    return R.case_file_kpis(read_table(spark, tables_dir, "case_files", ["notes"]))


def format_counts_br(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Division totals with '.' as the thousands separator, for display."""
    return R.format_counts_br(_records(spark, tables_dir, "division"))


def normalized_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes held by several records once case and padding are ignored."""
    return R.normalized_code_collisions(_records(spark, tables_dir, "id", "code"))


def redelivered_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt ids the feed delivered more than once, with their copy counts."""
    return R.redelivered_attempts(read_table(spark, tables_dir, "attempts", ["id"]))


def approx_daily_searchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct searchers per day."""
    return R.approx_daily_searchers(read_table(spark, tables_dir, "attempts"))


def approx_top_notations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Frequent-items sketch of the k most frequent trimmed notations."""
    return R.approx_top_notations(_records(spark, tables_dir, "notation"), k)


def distinct_divisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct division values in raw, trimmed and upper-trimmed forms, sorted."""
    return R.distinct_divisions(_records(spark, tables_dir, "division"))


def search_success_by_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per division: records searched, found by a search, success rate, still missing."""
    return R.search_success_by_division(
        _records(spark, tables_dir, "id", "division", "located"),
        read_table(spark, tables_dir, "attempts", ["id", "record_id", "status"]),
    )


def stale_missing(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, days: int = 180) -> DataFrame:
    """Work queue of missing records not searched in the last `days` days (never searched first)."""
    return R.stale_missing(
        _records(spark, tables_dir, "id", "code", "division", "located"),
        read_table(spark, tables_dir, "attempts", ["id", "record_id", "status", "created_at"]),
        as_of,
        days,
    )


def searcher_ranking(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE, days: int = 30, k: int = 10) -> DataFrame:
    """The k most active searchers over the trailing ``days`` days, with successes."""
    return R.searcher_ranking(read_table(spark, tables_dir, "attempts"), as_of, days, k)


def merge_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each division and notation merged, with missing rates and the spelling to keep."""
    return R.merge_variants(_records(spark, tables_dir, "division", "notation", "notes"))


def search_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By month of first search and division: how many documents turned up later, and how fast."""
    return R.search_cohorts(_records(spark, tables_dir, "id", "division"), read_table(spark, tables_dir, "attempts"))


def follow_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search for a document from first attempt to find; long hunts, and documents lost again."""
    return R.follow_searches(_records(spark, tables_dir, "id"), read_table(spark, tables_dir, "attempts"))


def missing_backlog(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Each division's stock of missing documents, month by month over the last year."""
    return R.missing_backlog(
        _records(spark, tables_dir, "id", "division", "inserted_at", "located", "located_on"),
        read_table(spark, tables_dir, "attempts", ["record_id", "status", "created_at"]),
        as_of,
    )
