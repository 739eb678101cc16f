"""Ready-to-run catalogue change jobs: uploads, form edits, manual entries,
search attempts and display forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import accepted_status
from ..functions.text import strip
from ..operators import changes as C
from ..operators import display as D
from ..operators import ingest as I
from ..operators.common import materialize
from ..sources.tables import RECORD_COLUMNS, read_table

CHANGE_TIME = dt.datetime(2026, 6, 30, 12, 0, 0)
UPLOAD_ACTOR = "carga.lote"


def _edits(spark: SparkSession, tables_dir: str, form: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_edits").where(F.col("form") == form)


def _upload(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "upload_files"), read_table(spark, tables_dir, "upload_rows")


# ------------------------------------------------------------------ uploads
def conform_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each upload row's raw cells by catalogue field, after matching the file's headers."""
    return I.conform_headers(*_upload(spark, tables_dir))


def coerce_upload_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two date fields of conformed upload rows, parsed (bad values NULL)."""
    return I.coerce_dates(I.conform_headers(*_upload(spark, tables_dir)))


def coerce_located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The located cell of conformed upload rows as a boolean."""
    c = I.conform_headers(*_upload(spark, tables_dir))
    return c.select("source_file", "row_no", I.coerce_located("located").alias("located"))


def require_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized code and division of upload rows and whether each row is valid."""
    return I.require_keys(I.conform_headers(*_upload(spark, tables_dir)))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each upload file whole, with the first failing reason."""
    return I.check_domains(*_upload(spark, tables_dir))


def _ingest(spark: SparkSession, tables_dir: str):
    files, rows = _upload(spark, tables_dir)
    records = read_table(spark, tables_dir, "records")
    batch = I.prepare_upload(files, rows)
    assigned = I.assign_codes(records, batch.valid, files)
    outcomes = I.upsert_records(batch.valid, assigned)
    summary = I.ingest_summary(batch.checked, batch.clean, outcomes)
    return records, batch, assigned, outcomes, summary


def upsert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each valid row of the accepted uploads lands: inserted or updated."""
    return _ingest(spark, tables_dir)[3]


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload file: valid, skipped, inserted and updated rows."""
    return _ingest(spark, tables_dir)[4]


def upload_ingest(spark: SparkSession, tables_dir: str, actor=UPLOAD_ACTOR, now=CHANGE_TIME) -> DataFrame:
    """The catalogue after loading every accepted upload file."""
    records, _batch, assigned, _outcomes, _summary = _ingest(spark, tables_dir)
    return I.apply_upload(records, assigned, actor, now)


def append_audit_events(spark: SparkSession, tables_dir: str, actor=UPLOAD_ACTOR, now=CHANGE_TIME) -> DataFrame:
    """Audit rows, one per accepted upload file, with its ingest counts."""
    summary = _ingest(spark, tables_dir)[4]
    return I.upload_audit_events(summary, read_table(spark, tables_dir, "audit_log", ["id"]), actor, now)


def upload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload file: rows, valid rows, rows lacking code or division, verdict."""
    return I.upload_quality(I.prepare_upload(*_upload(spark, tables_dir)))


def preview_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalogue values the uploads would change, and which details they would erase."""
    return I.preview_uploads(read_table(spark, tables_dir, "records"), I.prepare_upload(*_upload(spark, tables_dir)).valid)


# ------------------------------------------------------------------ form edits
def validate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manual entries checked: division required, exactly one of code and notation."""
    v = I.validate_entries(_edits(spark, tables_dir, "manual_entry"))
    return v.select("seq", "outcome", "reason", F.col("_notation").alias("notation"))


def upsert_entries(spark: SparkSession, tables_dir: str, now=CHANGE_TIME) -> DataFrame:
    """The catalogue after applying the valid manual entries."""
    return I.upsert_entries(read_table(spark, tables_dir, "records"), _edits(spark, tables_dir, "manual_entry"), now)


def update_by_code(spark: SparkSession, tables_dir: str, now=CHANGE_TIME) -> DataFrame:
    """The catalogue after the edits addressed by code."""
    return C.update_by_code(read_table(spark, tables_dir, "records"), _edits(spark, tables_dir, "edit_by_code"), now)


def update_by_id(spark: SparkSession, tables_dir: str, now=CHANGE_TIME) -> DataFrame:
    """The catalogue after the validated edits addressed by id."""
    new, _rejected = C.update_by_id(read_table(spark, tables_dir, "records"), _edits(spark, tables_dir, "edit_by_id"), now)
    return new


def update_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after the description edits addressed by exact code."""
    return C.update_description(read_table(spark, tables_dir, "records"), _edits(spark, tables_dir, "edit_description"))


# ------------------------------------------------------------------ attempts
def append_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and normalize the attempt feed: one outcome row per attempt id."""
    a = read_table(spark, tables_dir, "attempts").distinct()
    st = accepted_status("status")
    return a.select(
        "id",
        F.when(st.isNotNull(), "accepted").otherwise("rejected").alias("outcome"),
        "record_id",
        st.alias("status"),
        F.coalesce(strip("note"), F.lit("")).alias("note"),
        "created_by",
        "created_at",
    )


def mark_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with every record that had a successful search flagged located."""
    return C.mark_found(
        read_table(spark, tables_dir, "records"),
        read_table(spark, tables_dir, "attempts", ["id", "record_id", "status", "created_by", "created_at"]),
    ).select(*RECORD_COLUMNS)


# ------------------------------------------------------------------ display
def format_record_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's dates in Brazilian display form."""
    return D.format_record_dates(
        read_table(spark, tables_dir, "records", ["id", "registered_on", "located_on", "inserted_at", "updated_at"])
    )


def attempt_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Badge text and shortened note of each search attempt."""
    return D.attempt_labels(read_table(spark, tables_dir, "attempts", ["id", "status", "note"]))


def compose_notations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notation composed from number, box and bundle for every form submission."""
    return D.compose_notations(read_table(spark, tables_dir, "record_edits", ["seq", "number", "box", "bundle"]))


def slugify_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Machine-safe slug of every upload header."""
    return D.slugify_headers(read_table(spark, tables_dir, "upload_files", ["source_file", "headers"]))


# ------------------------------------------------------------------ whole catalogue
def nightly_catalogue(spark: SparkSession, tables_dir: str, actor=UPLOAD_ACTOR, now=CHANGE_TIME) -> DataFrame:
    """The catalogue after all edits, uploads, manual entries and search attempts received.

    Each change sees the catalogue that the one before it left, written in between."""
    given = read_table(spark, tables_dir, "records")
    records = materialize(C.update_by_id(given, _edits(spark, tables_dir, "edit_by_id"), now)[0])
    files, rows = _upload(spark, tables_dir)
    assigned = I.assign_codes(records, I.prepare_upload(files, rows).valid, files)
    records = materialize(I.apply_upload(records, assigned, actor, now))
    records = materialize(I.upsert_entries(records, _edits(spark, tables_dir, "manual_entry"), now))
    records = C.update_by_code(records, _edits(spark, tables_dir, "edit_by_code"), now)
    records = C.update_description(records, _edits(spark, tables_dir, "edit_description"))
    # Attempts name records as given; a new record may not take over their ids.
    attempts = read_table(spark, tables_dir, "attempts", ["id", "record_id", "status", "created_by", "created_at"])
    attempts = attempts.join(given.select(F.col("id").alias("record_id")), "record_id", "left_semi")
    return C.mark_found(records, attempts).select(*RECORD_COLUMNS)


def catalogue_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged record compared with what the audit log last said about it."""
    return C.catalogue_drift(read_table(spark, tables_dir, "records"), read_table(spark, tables_dir, "audit_log"))


def migrate_legacy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of every row of the legacy code tables when they move into the catalogue."""
    return C.migrate_legacy_codes(read_table(spark, tables_dir, "legacy_codes"), read_table(spark, tables_dir, "records", ["id", "code"]))


def merge_double_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue with entries of the same document under differently written codes merged."""
    return C.merge_double_entries(read_table(spark, tables_dir, "records"), read_table(spark, tables_dir, "attempts", ["id", "record_id"]))
