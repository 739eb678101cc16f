"""Spreadsheet upload pipeline: conform, clean, validate whole files, upsert.

Uploaded workbooks arrive as two tables: ``upload_files`` (one row per file with
its header row) and ``upload_rows`` (one row per sheet row with its raw cells).
The pipeline is

    conform_headers -> coerce dates / flag -> require_keys -> check_domains
    -> upsert_records / apply_upload -> ingest_summary -> audit events

Header positions are resolved once per file (a small table) and joined to the
rows, so a file with millions of rows costs one broadcast lookup per row. Files
are accepted or rejected whole: one bad row rejects its file only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date, ts_lit, upload_date
from ..functions.rules import DIVISIONS, audit_details, count_if
from ..functions.text import fold_text, is_blank, strip, strip_or_null
from .common import materialize, number_rows

# Catalogue fields an upload can fill, in output order.
UPLOAD_FIELDS = (
    "collection", "title", "code", "notation", "shelf", "registered_on", "located_on", "located", "notes",
    "division",
)

# Accepted spreadsheet headers per field, after folding (NBSP to space, strip,
# accents removed, lower case, single spaces).
HEADER_ALIASES = {
    "code": ("codigo de referencia", "codigo referencia", "codigoreferencia", "cod referencia",
             "codreferencia", "codigo_referencia", "cod_referencia"),
    "division": ("divisao",),
    "registered_on": ("data", "data registro", "data do registro"),
    "located_on": ("data da localizacao", "data localizacao"),
    "located": ("localizado",),
    "collection": ("fundo/colecao", "fundo / colecao", "fundo colecao", "fundo"),
    "title": ("titulo / conteudo", "titulo/conteudo", "titulo conteudo", "titulo"),
    "notation": ("notacao",),
    "shelf": ("localizacao fisica", "localizacao"),
    "notes": ("observacoes", "observacao"),
}

# Fields a keyed merge overwrites, NULLs included.
MERGED_FIELDS = (
    "collection", "title", "notation", "shelf", "registered_on", "located_on", "notes", "division", "located",
)

# Spreadsheet texts read as "located = yes".
LOCATED_YES = ("sim", "s", "true", "1", "yes")

# Longest text a catalogue column holds.
MAX_TEXT = 255


def header_positions(upload_files: DataFrame, aliases: dict = HEADER_ALIASES) -> DataFrame:
    """Per file, the 1-based cell position of each field (NULL when absent).
    The leftmost header that folds to an alias of a field wins.

    A plain projection over the file register: the headers are folded with a
    lambda over the array and each field takes the first matching position, so
    no explode, join or shuffle is needed.
    """
    folded = F.transform("headers", lambda h: F.when(h.isNotNull(), fold_text(h)))

    def matches(names):
        return lambda h: F.coalesce(h.isin(*names), F.lit(False))

    cols = []
    for f in UPLOAD_FIELDS:
        hit = F.array_position(F.transform("_folded", matches(aliases[f])), True)
        cols.append(F.when(hit > 0, hit.cast("int")).alias(f"{f}_pos"))
    return upload_files.select("source_file", folded.alias("_folded")).select("source_file", *cols)


def distinct_upload_rows(upload_rows: DataFrame) -> DataFrame:
    """Redelivered sheet rows are copies; keep one per (source_file, row_no).
    The copies are identical rows, so a row-level distinct (a hash aggregate)
    removes them."""
    return upload_rows.distinct()


def conform_headers(upload_files: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Raw cell text per catalogue field for every row of files that have both
    a code and a division header."""
    pos = header_positions(upload_files).where(F.col("code_pos").isNotNull() & F.col("division_pos").isNotNull())
    rows = distinct_upload_rows(upload_rows).join(pos, "source_file", "inner")
    return rows.select(
        "source_file", "row_no",
        *[F.try_element_at("cells", F.col(f"{f}_pos")).alias(f) for f in UPLOAD_FIELDS],
    )


def coerce_located(c) -> F.Column:
    """Located cell to boolean: only yes-words count; anything else is false."""
    return F.coalesce(F.lower(strip(c)).isin(*LOCATED_YES), F.lit(False))


def coerce_dates(conformed: DataFrame) -> DataFrame:
    return conformed.select(
        "source_file", "row_no",
        upload_date("registered_on").alias("registered_on"),
        upload_date("located_on").alias("located_on"),
    )


def require_keys(conformed: DataFrame) -> DataFrame:
    """Normalized code and division and whether the row is valid.

    ``file_has_valid`` comes from a per-file aggregate joined back, not from a
    window per file, so one huge file does not land in one task.
    """
    keyed = conformed.select(
        "source_file", "row_no",
        strip_or_null("code").alias("code"),
        F.upper(strip_or_null("division")).alias("division"),
    )
    reason = F.when(F.col("code").isNull(), "no_code").when(F.col("division").isNull(), "no_division")
    keyed = keyed.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("skipped")
    )
    per_file = keyed.groupBy("source_file").agg(F.bool_or(F.col("outcome") == "valid").alias("file_has_valid"))
    return keyed.join(per_file, "source_file", "left").select(
        "source_file", "row_no", "code", "division", "outcome", "reason", "file_has_valid"
    )


def clean_rows(conformed: DataFrame) -> DataFrame:
    """Conformed rows with typed values: dates parsed, flag coerced, code and
    division normalized, and the row's outcome."""
    return conformed.select(
        "source_file", "row_no", "collection", "title",
        strip_or_null("code").alias("code"),
        "notation", "shelf",
        upload_date("registered_on").alias("registered_on"),
        upload_date("located_on").alias("located_on"),
        coerce_located("located").alias("located"),
        "notes",
        F.upper(strip_or_null("division")).alias("division"),
    ).withColumn(
        "outcome", F.when(F.col("code").isNotNull() & F.col("division").isNotNull(), "valid").otherwise("skipped")
    )


def check_domains(upload_files: DataFrame, upload_rows: DataFrame, divisions=DIVISIONS) -> DataFrame:
    """Accept or reject each upload file whole, with the first failing reason."""
    return check_cleaned(header_positions(upload_files), clean_rows(conform_headers(upload_files, upload_rows)), divisions)


def check_cleaned(pos: DataFrame, rows: DataFrame, divisions=DIVISIONS, max_text: int | None = MAX_TEXT) -> DataFrame:
    """``check_domains`` over precomputed header positions and cleaned rows; without ``max_text``, texts of any length pass."""
    valid = rows.where(F.col("outcome") == "valid")
    too_long = F.lit(False)
    for c in ("collection", "code", "notation", "shelf", "division") if max_text else ():
        too_long = too_long | F.coalesce(F.length(c) > max_text, F.lit(False))
    per_file = valid.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_valid"),
        F.bool_or(~F.col("division").isin(*divisions)).alias("_unknown"),
        F.bool_or(too_long).alias("_long"),
    )
    j = pos.join(per_file, "source_file", "left")
    reason = (
        F.when(F.col("code_pos").isNull(), "no_code_header")
        .when(F.col("division_pos").isNull(), "no_division_header")
        .when(F.coalesce(F.col("_valid"), F.lit(0)) == 0, "no_valid_row")
        .when(F.col("_unknown"), "unknown_division")
        .when(F.col("_long"), "too_long")
    )
    return j.select("source_file", reason.isNull().alias("accepted"), reason.alias("reason"))


class UploadBatch:
    """The shared stages of one upload run, built once and reused by every
    output (outcomes, summary, new catalogue, audit)."""

    def __init__(self, upload_files: DataFrame, upload_rows: DataFrame, divisions=DIVISIONS, max_text: int | None = MAX_TEXT,
                 store: bool = False):
        self.positions = header_positions(upload_files)
        usable = self.positions.where(F.col("code_pos").isNotNull() & F.col("division_pos").isNotNull())
        rows = distinct_upload_rows(upload_rows).join(usable, "source_file", "inner")
        self.conformed = rows.select(
            "source_file", "row_no",
            *[F.try_element_at("cells", F.col(f"{f}_pos")).alias(f) for f in UPLOAD_FIELDS],
        )
        self.clean = materialize(clean_rows(self.conformed)) if store else clean_rows(self.conformed)
        self.checked = check_cleaned(self.positions, self.clean, divisions, max_text)
        accepted = self.checked.where("accepted").select("source_file")
        self.valid = self.clean.where(F.col("outcome") == "valid").join(accepted, "source_file", "left_semi")


def prepare_upload(
    upload_files: DataFrame, upload_rows: DataFrame, divisions=DIVISIONS, max_text: int | None = MAX_TEXT, store: bool = False
) -> UploadBatch:
    """With ``store``, the cleaned rows are written once, for rows that take long to read."""
    return UploadBatch(upload_files, upload_rows, divisions, max_text, store)


def _max_id(records: DataFrame):
    """Scalar subquery: the highest id in use (0 for an empty table)."""
    return records.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("m")).scalar()


def assign_codes(
    records: DataFrame, valid_rows: DataFrame, upload_files: DataFrame, max_id: Column | None = None
) -> DataFrame:
    """One row per code among the valid upload rows, applied in
    (source_file, row_no) order: the first and last row, the final values
    (last row wins, NULLs included), how many rows carry it, and the record it
    lands on: the existing record with exactly that code, or a new id.

    New ids are ``max(id) + row_no * files + file_rank`` of the code's first row:
    distinct whatever the row numbers, above every existing id and stable under
    re-execution, without numbering all rows.
    Everything is one partial aggregation per code, so a code repeated on a
    large share of the rows shrinks to one row before any join.
    """
    order = F.struct("source_file", "row_no")
    per_code = valid_rows.groupBy("code").agg(
        F.min(order).alias("_first"),
        F.max_by(F.struct(*MERGED_FIELDS), order).alias("_v"),
        F.count(F.lit(1)).alias("_rows"),
    )
    existing = records.where(~is_blank("code")).select(F.col("code").alias("_ecode"), F.col("id").alias("_rid"))
    # Files are ranked from the (small) upload register, not from the rows.
    files = upload_files.select("source_file").distinct()
    ranks = number_rows(files, [F.asc("source_file")], name="_file_rank")
    j = per_code.join(existing, per_code["code"] == existing["_ecode"], "left").join(
        ranks, F.col("_first.source_file") == ranks["source_file"], "left"
    )
    top = max_id if max_id is not None else _max_id(records)
    n_files = ranks.agg(F.coalesce(F.max("_file_rank"), F.lit(1)).alias("n")).scalar()
    new_id = top + F.col("_first.row_no") * n_files + F.col("_file_rank")
    return j.select(
        "code", "_first", "_v", "_rows",
        F.col("_rid").isNull().alias("_new"),
        F.coalesce(F.col("_rid"), new_id).cast("long").alias("record_id"),
    )


def upsert_records(valid_rows: DataFrame, assigned: DataFrame) -> DataFrame:
    """Outcome of the keyed merge for every valid row: 'updated' when its code
    already exists or an earlier row brought it, else 'inserted'."""
    per_code = assigned
    j = valid_rows.select("source_file", "row_no", "code").join(
        per_code.select("code", "_first", "_new", "record_id"), "code", "inner"
    )
    inserted = F.col("_new") & (F.struct("source_file", "row_no") == F.col("_first"))
    return j.select(
        "source_file", "row_no", "code",
        F.when(inserted, "inserted").otherwise("updated").alias("outcome"),
        "record_id",
    )


def ingest_summary(checked: DataFrame, keyed_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per accepted file: valid, skipped, inserted and updated row counts."""
    acc = checked.where("accepted").select("source_file")
    counts = keyed_rows.groupBy("source_file").agg(
        count_if(F.col("outcome") == "valid").alias("valid_rows"),
        count_if(F.col("outcome") == "skipped").alias("skipped_rows"),
    )
    ups = outcomes.groupBy("source_file").agg(
        count_if(F.col("outcome") == "inserted").alias("inserted"),
        count_if(F.col("outcome") == "updated").alias("updated"),
    )
    j = acc.join(counts, "source_file", "left").join(ups, "source_file", "left")
    z = F.lit(0).cast("long")
    return j.select(
        "source_file",
        F.coalesce("valid_rows", z).alias("valid_rows"), F.coalesce("skipped_rows", z).alias("skipped_rows"),
        F.coalesce("inserted", z).alias("inserted"), F.coalesce("updated", z).alias("updated"),
    )


def apply_upload(records: DataFrame, assigned: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """The new catalogue after applying the per-code results of ``assign_codes``.

    Existing records keep id and ``inserted_*`` and get the final values and
    ``updated_*``; new codes become records, stamped as updated too when a
    later row rewrote them. Other records are unchanged.
    """
    now_lit = ts_lit(now)
    upd = assigned.where(~F.col("_new")).select(F.col("code").alias("_code"), "_v")
    # Records with a blank code can match nothing; they skip the join rather than
    # all hashing to one of its partitions.
    unkeyed = records.where(is_blank("code"))
    records_keyed = records.where(~is_blank("code"))
    merged = records_keyed.join(upd, records_keyed["code"] == upd["_code"], "left")
    hit = F.col("_code").isNotNull()
    cols = []
    for c in records.columns:
        if c in MERGED_FIELDS:
            cols.append(F.when(hit, F.col(f"_v.{c}")).otherwise(records_keyed[c]).alias(c))
        elif c == "updated_by":
            cols.append(F.when(hit, F.lit(actor)).otherwise(records_keyed[c]).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, now_lit).otherwise(records_keyed[c]).alias(c))
        else:
            cols.append(records_keyed[c])
    updated = merged.select(*cols).unionByName(unkeyed)
    fresh = assigned.where("_new").select(
        F.col("record_id").alias("id"),
        "code",
        *[F.col(f"_v.{c}").alias(c) for c in MERGED_FIELDS],
        F.lit(actor).alias("inserted_by"),
        now_lit.alias("inserted_at"),
        F.when(F.col("_rows") > 1, F.lit(actor)).alias("updated_by"),
        F.when(F.col("_rows") > 1, now_lit).alias("updated_at"),
    )
    return updated.unionByName(fresh.select(*records.columns))


def upload_changes(touched: DataFrame, assigned: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """Only the records an upload changes: the updated ones (from ``touched``,
    the current rows of the codes it names) and the new ones. Used to write
    a change set instead of rewriting the whole catalogue."""
    full = apply_upload(touched, assigned, actor, now)
    codes = assigned.select(F.col("code").alias("_c"))
    return full.join(codes, full["code"] == codes["_c"], "left_semi")


def upload_audit_events(summary: DataFrame, audit_log: DataFrame, actor: str, now: dt.datetime) -> DataFrame:
    """One UPLOAD_PLANILHA audit row per accepted file, with its counts as JSON.
    New ids continue above the log's maximum, in file-name order."""
    details = audit_details({
        "origem": "source_file", "total_linhas_validas": "valid_rows", "linhas_ignoradas": "skipped_rows",
        "inseridos": "inserted", "atualizados": "updated",
    })
    numbered = number_rows(summary.withColumn("details", details), [F.asc("source_file")], name="_n")
    return numbered.select(
        (_max_id(audit_log) + F.col("_n")).cast("long").alias("id"),
        ts_lit(now).alias("created_at"),
        F.lit(actor).alias("created_by"),
        F.lit("REGISTRO").alias("entity_type"),
        F.lit(None).cast("long").alias("entity_id"),
        F.lit("UPLOAD_PLANILHA").alias("action"),
        "details",
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Manual entries: division required and exactly one of code and notation.
    A missing notation is composed from number, box and bundle."""
    code = strip_or_null("code")
    composed = F.concat_ws(", ", strip_or_null("number"), strip_or_null("box"), strip_or_null("bundle"))
    notation = F.coalesce(strip_or_null("notation"), F.when(composed != "", composed))
    division = strip_or_null("division")
    reason = (
        F.when(division.isNull(), "no_division")
        .when(code.isNull() & notation.isNull(), "no_key")
        .when(code.isNotNull() & notation.isNotNull(), "both_keys")
    )
    return entries.select(
        "*",
        F.when(reason.isNull(), "valid").otherwise("rejected").alias("outcome"),
        reason.alias("reason"),
        notation.alias("_notation"),
    )


def entry_values(valid: DataFrame) -> DataFrame:
    """Typed catalogue values of valid manual entries."""
    return valid.select(
        "seq", "submitted_by",
        "collection", "title",
        strip_or_null("code").alias("code"),
        F.col("_notation").alias("notation"),
        "shelf",
        iso_date("registered_on").alias("registered_on"),
        iso_date("located_on").alias("located_on"),
        "notes",
        strip_or_null("division").alias("division"),
        F.coalesce(F.col("located") == "true", F.lit(False)).alias("located"),
    )


def upsert_entries(records: DataFrame, entries: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply valid manual entries: keyed by exact code they update or insert
    (later repeats of a new code update it); notation-only entries always insert.
    New records get ``max(id) + seq`` of the entry that created them."""
    vals = entry_values(validate_entries(entries).where(F.col("outcome") == "valid"))
    keyed = vals.where(F.col("code").isNotNull())
    loose = vals.where(F.col("code").isNull())
    order = F.col("seq")
    payload = F.struct(*MERGED_FIELDS, "submitted_by")
    per_code = keyed.groupBy("code").agg(
        F.max_by(payload, order).alias("_v"), F.min("seq").alias("_first_seq"),
        F.min_by("submitted_by", order).alias("_first_by"), F.count(F.lit(1)).alias("_rows"),
    )
    existing = records.where(~is_blank("code")).select(F.col("code").alias("_code"), F.lit(True).alias("_hit"))
    per_code = per_code.join(existing, per_code["code"] == existing["_code"], "left")
    now_lit = ts_lit(now)
    upd = per_code.where(F.col("_hit")).select("_code", "_v")
    unkeyed = records.where(is_blank("code"))
    records_keyed = records.where(~is_blank("code"))
    merged = records_keyed.join(upd, records_keyed["code"] == upd["_code"], "left")
    hit = F.col("_v").isNotNull()
    cols = []
    for c in records.columns:
        if c in MERGED_FIELDS:
            cols.append(F.when(hit, F.col(f"_v.{c}")).otherwise(records_keyed[c]).alias(c))
        elif c == "updated_by":
            cols.append(F.when(hit, F.col("_v.submitted_by")).otherwise(records_keyed[c]).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, now_lit).otherwise(records_keyed[c]).alias(c))
        else:
            cols.append(records_keyed[c])
    updated = merged.select(*cols).unionByName(unkeyed)
    new_keyed = per_code.where(F.col("_hit").isNull()).select(
        "code", F.col("_first_seq").alias("_order"), F.col("_first_by").alias("inserted_by"),
        F.when(F.col("_rows") > 1, F.col("_v.submitted_by")).alias("updated_by"),
        F.when(F.col("_rows") > 1, now_lit).alias("updated_at"),
        *[F.col(f"_v.{c}").alias(c) for c in MERGED_FIELDS],
    )
    new_loose = loose.select(
        "code", F.col("seq").alias("_order"), F.col("submitted_by").alias("inserted_by"),
        F.lit(None).cast("string").alias("updated_by"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        *MERGED_FIELDS,
    )
    # New ids: the maximum id plus the seq of the entry that created the record
    # (entries have distinct seqs), so no global numbering is needed.
    fresh = new_keyed.unionByName(new_loose)
    fresh = fresh.select(
        (_max_id(records) + F.col("_order")).cast("long").alias("id"), "*", now_lit.alias("inserted_at")
    ).drop("_order")
    return updated.unionByName(fresh.select(*records.columns))


def upload_quality(batch: UploadBatch) -> DataFrame:
    """Per upload file: conformed rows, valid rows, rows lacking a code or a
    division, and the file's verdict with its reason."""
    keyed = batch.clean.select(
        "source_file",
        F.col("code").isNull().alias("_no_code"),
        (F.col("code").isNotNull() & F.col("division").isNull()).alias("_no_div"),
        (F.col("outcome") == "valid").alias("_ok"),
    )
    per_file = keyed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("_ok")).alias("valid_rows"),
        count_if(F.col("_no_code")).alias("no_code"),
        count_if(F.col("_no_div")).alias("no_division"),
    )
    z = F.lit(0).cast("long")
    j = batch.checked.join(per_file, "source_file", "left")
    return j.select(
        "source_file",
        *[F.coalesce(c, z).alias(c) for c in ("rows", "valid_rows", "no_code", "no_division")],
        "accepted", "reason",
    )


def preview_uploads(records: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Each catalogue value that the valid upload rows would change, before they are
    loaded: old and new value as text, whether a detail would be erased, and the
    row that does it (the last one with the record's code)."""
    row = F.struct("source_file", "row_no")
    last = valid_rows.groupBy("code").agg(F.max(row).alias("_row"), F.max_by(F.struct(*MERGED_FIELDS), row).alias("_new"))
    values = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("old"), F.col(f"_new.{f}").cast("string").alias("new"))
        for f in MERGED_FIELDS
    ])
    changed = F.filter(values, lambda v: ~v["old"].eqNullSafe(v["new"]))
    cells = records.where(~is_blank("code")).join(last, "code").select("id", F.explode(changed).alias("v"), "_row.*")
    holds = lambda c: F.coalesce(strip(c) != "", F.lit(False))
    return cells.select(
        "id", "v.field", F.col("v.old").alias("old_value"), F.col("v.new").alias("new_value"),
        (holds("v.old") & ~holds("v.new")).alias("erased"), "source_file", "row_no",
    )
