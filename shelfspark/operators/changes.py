"""Batch edits of the catalogue: each operator takes the current table and a
table of changes and returns the new table (Parquet has no in-place UPDATE).

Changes carry a ``seq``; when several address the same record the one with the
highest ``seq`` wins. Per-record reductions use ``max_by`` (partial
aggregation), so a record edited very often costs no more than one row per
input partition, and the result is one left join of the catalogue with the
reduced change set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_date, ts_lit
from ..functions.rules import DIVISIONS, FOUND, accepted_status
from ..functions.text import compose_notation, is_blank, strip, strip_or_null, trim_spaces

EDIT_FIELDS_BY_CODE = ("collection", "title", "notation", "shelf", "located_on", "notes", "division", "located")
EDIT_FIELDS_BY_ID = (
    "collection", "title", "code", "notation", "shelf", "registered_on", "located_on", "notes", "division", "located",
)
DESCRIPTION_FIELDS = ("collection", "title", "notation", "shelf", "notes", "division", "located_on")


def _flag(c: str) -> Column:
    """Form checkbox text: only the exact text 'true' is true."""
    return F.coalesce(F.col(c) == "true", F.lit(False))


def located_date(now: dt.datetime) -> Column:
    """An edit's located date; ``now``'s day if it marks a record located without one."""
    typed = iso_date("located_on")
    return F.when(_flag("located") & typed.isNull(), F.lit(now.date())).otherwise(typed)


def _overlay(
    records: DataFrame, latest: DataFrame, key: str, fields, stamp_by: Column | None, stamp_at: Column | None,
    unmatched: Column | None = None,
) -> DataFrame:
    """Left-join ``latest`` (one row per key with struct ``_v``) onto records and
    take the struct's fields where it matched.

    Records for which ``unmatched`` holds can match nothing; they bypass the join
    instead of all hashing to one partition of it.
    """
    if unmatched is not None:
        keyed, unkeyed = records.where(~unmatched), records.where(unmatched)
        return _overlay(keyed, latest, key, fields, stamp_by, stamp_at).unionByName(unkeyed)
    j = records.join(latest, records[key] == latest["_key"], "left")
    hit = F.col("_key").isNotNull()
    cols = []
    for c in records.columns:
        if c in fields:
            cols.append(F.when(hit, F.col(f"_v.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_by" and stamp_by is not None:
            cols.append(F.when(hit, stamp_by).otherwise(F.col(c)).alias(c))
        elif c == "updated_at" and stamp_at is not None:
            cols.append(F.when(hit, stamp_at).otherwise(F.col(c)).alias(c))
        else:
            cols.append(records[c])
    return j.select(*cols)


def update_by_code(records: DataFrame, edits: DataFrame, now: dt.datetime) -> DataFrame:
    """Edits addressed by exact code overwrite eight fields and stamp the change;
    edits lacking code or division are rejected; unknown codes change nothing."""
    e = edits.select(
        "seq", "submitted_by", "collection", "title", "notation", "shelf", "notes",
        strip_or_null("code").alias("code"),
        F.upper(strip_or_null("division")).alias("division"),
        iso_date("located_on").alias("located_on"),
        _flag("located").alias("located"),
    ).where(F.col("code").isNotNull() & F.col("division").isNotNull())
    latest = e.groupBy(F.col("code").alias("_key")).agg(
        F.max_by(F.struct(*EDIT_FIELDS_BY_CODE, "submitted_by"), "seq").alias("_v")
    )
    return _overlay(records, latest, "code", EDIT_FIELDS_BY_CODE, F.col("_v.submitted_by"), ts_lit(now), is_blank("code"))


def validate_id_edits(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits by id with a ``reason`` (NULL when accepted): unknown id, division
    outside the five, non-ISO date, or a code another record holds or another
    record's earlier edit claims (the lowest seq wins a contested code)."""
    e = edits.select(
        "seq", "submitted_by", "record_id", "collection", "title", "notation", "shelf", "notes",
        "registered_on", "located_on", "located",
        strip_or_null("code").alias("_code"),
        F.upper(strip_or_null("division")).alias("_division"),
    )
    ids = records.select(F.col("id").alias("_known"))
    holders = records.where(~is_blank("code")).select(F.col("code").alias("_held_code"), F.col("id").alias("_holder"))
    e = e.join(ids, e["record_id"] == ids["_known"], "left")
    e = e.join(holders, e["_code"] == holders["_held_code"], "left")

    def bad_date(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & (v != "") & iso_date(v).isNull()

    pre = (
        F.when(F.col("_known").isNull(), "unknown_id")
        .when(~F.coalesce(F.col("_division").isin(*DIVISIONS), F.lit(False)), "bad_division")
        .when(bad_date("registered_on") | bad_date("located_on"), "bad_date")
        .when(F.col("_holder").isNotNull() & (F.col("_holder") != F.col("record_id")), "code_taken")
    )
    e = e.withColumn("_pre", pre)
    claims = e.where(F.col("_pre").isNull() & F.col("_code").isNotNull()).groupBy(F.col("_code").alias("_claim_code")).agg(
        F.min_by("record_id", "seq").alias("_claimant")
    )
    e = e.join(claims, e["_code"] == claims["_claim_code"], "left")
    reason = F.coalesce(
        F.col("_pre"),
        F.when(F.col("_claimant").isNotNull() & (F.col("_claimant") != F.col("record_id")), "code_claimed"),
    )
    return e.withColumn("reason", reason).drop("_known", "_held_code", "_holder", "_pre", "_claim_code", "_claimant")


def update_by_id(records: DataFrame, edits: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Apply validated edits by id; returns ``(new_records, rejected_edits)``.

    Accepted edits overwrite ten fields, code included; a record marked located
    without a date is dated ``now``'s day."""
    checked = validate_id_edits(records, edits)
    ok = checked.where(F.col("reason").isNull())
    vals = ok.select(
        F.col("record_id").alias("_key"), "seq", "submitted_by",
        "collection", "title", F.col("_code").alias("code"), "notation", "shelf",
        iso_date("registered_on").alias("registered_on"),
        located_date(now).alias("located_on"),
        "notes", F.col("_division").alias("division"), _flag("located").alias("located"),
    )
    latest = vals.groupBy("_key").agg(F.max_by(F.struct(*EDIT_FIELDS_BY_ID, "submitted_by"), "seq").alias("_v"))
    out = _overlay(records, latest, "id", EDIT_FIELDS_BY_ID, F.col("_v.submitted_by"), ts_lit(now))
    rejected = checked.where(F.col("reason").isNotNull()).select("seq", "record_id", "submitted_by", "reason")
    return out, rejected


def update_description(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite descriptive fields of records with exactly the edit's code, as
    given; the located date must be ISO or empty, else the edit is skipped.
    No normalization, no stamp."""
    lo = F.col("located_on")
    ok_date = lo.isNull() | (lo == "") | iso_date(lo).isNotNull()
    e = edits.where(F.col("code").isNotNull() & ok_date).select(
        "seq", "code", "collection", "title", "notation", "shelf", "notes", "division",
        iso_date("located_on").alias("located_on"),
    )
    latest = e.groupBy(F.col("code").alias("_key")).agg(F.max_by(F.struct(*DESCRIPTION_FIELDS), "seq").alias("_v"))
    return _overlay(records, latest, "code", DESCRIPTION_FIELDS, None, None, F.col("code").isNull())


def mark_found(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Set ``located`` for every record with an accepted successful attempt and
    stamp it with that record's latest success (created_at, then id).

    ``located_on`` is not touched and later failures never clear the flag, so
    replaying attempts is idempotent. ``max_by`` reduces a record with very
    many attempts partially before the shuffle.
    """
    ok = attempts.where(accepted_status("status") == FOUND).where(F.col("record_id").isNotNull())
    latest = ok.groupBy(F.col("record_id").alias("_key")).agg(
        F.max_by(F.struct("created_by", "created_at"), F.struct("created_at", "id")).alias("_v")
    )
    j = records.join(latest, records["id"] == latest["_key"], "left")
    hit = F.col("_key").isNotNull()
    cols = []
    for c in records.columns:
        if c == "located":
            cols.append(F.when(hit, F.lit(True)).otherwise(records[c]).alias(c))
        elif c == "updated_by":
            cols.append(F.when(hit, F.col("_v.created_by")).otherwise(records[c]).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, F.col("_v.created_at")).otherwise(records[c]).alias(c))
        else:
            cols.append(records[c])
    return j.select(*cols)


def patch_cells(table: DataFrame, patches: DataFrame, now: dt.datetime, allowed) -> DataFrame:
    """Apply ``(seq, id, column, value)`` patches to the allowed text columns
    and stamp ``updated_at``. The last patch per (id, column) wins."""
    p = patches.where(F.col("column").isin(*allowed))
    last = p.groupBy("id", "column").agg(F.max_by("value", "seq").alias("value"))
    per_id = last.groupBy(F.col("id").alias("_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_m")
    )
    j = table.join(per_id, table["id"] == per_id["_key"], "left")
    hit = F.col("_key").isNotNull()
    cols = []
    for c in table.columns:
        if c in allowed:
            cols.append(
                F.when(hit & F.map_contains_key("_m", F.lit(c)), F.element_at("_m", F.lit(c))).otherwise(table[c]).alias(c)
            )
        elif c == "updated_at":
            cols.append(F.when(hit, ts_lit(now)).otherwise(table[c]).alias(c))
        else:
            cols.append(table[c])
    return j.select(*cols)


def catalogue_drift(records: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Records that no longer hold what the audit log last said about them.

    The last edit or manual entry of each record counts, and a successful search
    logged after it makes the logged flag true. A record's whole log is reduced
    by partial aggregation."""
    said = lambda key: F.get_json_object("details", f"$.{key}")
    keys = F.json_object_keys("details")
    complete = F.lit(True)
    for key in ("divisao", "codigo_referencia", "localizado"):
        complete = complete & F.array_contains(keys, key)
    edit = (F.col("entity_type") == "REGISTRO") & F.col("action").isin("EDITAR_REGISTRO", "INSERIR_OU_ATUALIZAR_MANUAL") & complete
    found = (F.col("action") == "REGISTRAR_TENTATIVA") & (said("status") == FOUND)
    flag = F.coalesce(F.from_json("details", "localizado boolean")["localizado"], F.lit(False))
    values = F.struct(
        "created_at", "id", said("codigo_referencia").alias("code"), said("divisao").alias("division"), flag.alias("located"))
    last = audit_log.where(F.col("entity_id").isNotNull()).groupBy(F.col("entity_id").alias("record_id")).agg(
        F.max(F.when(edit, values)).alias("_said"), F.max(F.when(found, F.struct("created_at", "id"))).alias("_found")
    ).where(F.col("_said").isNotNull())
    later = F.coalesce(F.col("_found") > F.struct("_said.created_at", "_said.id"), F.lit(False))
    held = records.select("id", "code", "division", F.coalesce("located", F.lit(False)).alias("located"))
    known = F.col("id").isNotNull()
    plain = lambda c: F.coalesce(strip(c), F.lit(""))
    differs = lambda a, b, name: F.when(known, a != b).alias(name)
    return last.join(held, F.col("record_id") == F.col("id"), "left").select(
        "record_id", F.col("_said.id").alias("log_id"), known.alias("in_catalogue"),
        differs(plain("code"), plain("_said.code"), "code_differs"),
        differs(F.upper(plain("division")), F.upper(plain("_said.division")), "division_differs"),
        differs(F.col("located"), F.col("_said.located") | later, "located_differs"),
    )


def migrate_legacy_codes(legacy: DataFrame, records: DataFrame) -> DataFrame:
    """What becomes of every legacy row when the catalogue takes over the legacy tables.

    A code the catalogue holds is 'catalogued'; of the rows that share another
    code the one changed last is 'migrated', the others are 'superseded'."""
    coded = legacy.withColumn("code", strip_or_null("code"))
    held = records.where(~is_blank("code")).groupBy(strip("code").alias("code")).agg(F.max("id").alias("record_id"))
    newest = coded.where(F.col("code").isNotNull()).groupBy("code").agg(F.max(F.struct("updated_at", "id"))["id"].alias("_newest"))
    known = newest.join(held, "code", "left")
    outcome = F.when(F.col("record_id").isNotNull(), "catalogued").when(F.col("id") != F.col("_newest"), "superseded").otherwise("migrated")
    migrated = lambda c: F.when(outcome == "migrated", c)
    judged = coded.where(F.col("code").isNotNull()).join(known, "code").select(
        "id", outcome.alias("outcome"), "code", "record_id",
        migrated(F.upper(F.right("source_table", F.lit(5)))).alias("division"), migrated(compose_notation("box", "bundle")).alias("notation"),
    )
    without = coded.where(F.col("code").isNull()).select("id", F.lit("no_code").alias("outcome"), "code")
    return judged.unionByName(without, allowMissingColumns=True)


def replaced_doubles(records: DataFrame) -> DataFrame:
    """``id`` and ``kept_id`` of every record whose code, trimmed and upper-cased, others have too.

    The record with the greatest id stays, the one that lookups by code show."""
    coded = records.where(~is_blank("code")).select("id", F.upper(trim_spaces("code")).alias("_code"))
    groups = coded.groupBy("_code").agg(F.max("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return coded.join(groups, "_code").select("id", "kept_id")


def merge_doubles(records: DataFrame, replaced: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The catalogue with every group of ``replaced_doubles`` merged into its kept record.

    Details that the kept record lacks come from the greatest id that has them,
    and it is located if any of the group is. ``counts`` may give ``attempts`` for the
    ids that stay, to be added to them (others get 0)."""
    added = [] if counts is None else ["attempts"]
    known = replaced if counts is None else replaced.join(counts, "id", "full")
    # Without rows that have no id, both parts below read the same rows, so these are dealt by id only once.
    joined = records.where("id is not null").join(known, "id", "left")
    filled = []
    for name in records.columns:
        own = F.max_by(name, "id")
        if name == "id":
            value = F.max("id")
        elif name == "code":
            value = F.upper(trim_spaces(own))
        elif name == "located":
            value = F.when(F.bool_or("located"), True).otherwise(own)
        else:
            lacking = is_blank(name) if dict(records.dtypes)[name] == "string" else F.col(name).isNull()
            value = F.coalesce(F.max_by(name, F.when(~lacking, F.col("id"))), own)
        filled.append(value.alias(name))
    filled += [F.max(name).alias(name) for name in added]
    merged = joined.where(F.col("kept_id").isNotNull()).groupBy("kept_id").agg(*filled)
    columns = [*records.columns, *added]
    merged = joined.where(F.col("kept_id").isNull()).select(*columns).unionByName(merged.select(*columns))
    return merged.unionByName(records.where("id is null"), allowMissingColumns=True).fillna(0, added)


def under_kept_ids(attempts: DataFrame, replaced: DataFrame) -> DataFrame:
    """Search attempts with the record ids of removed doubles replaced by those of the kept records."""
    kept = replaced.where("id != kept_id").withColumnRenamed("id", "record_id")
    moved = attempts.join(kept, "record_id", "left")
    return moved.withColumn("record_id", F.coalesce("kept_id", "record_id")).select(*attempts.columns)


def merge_double_entries(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """The catalogue without double entries, and how many attempts were made for each record."""
    replaced = replaced_doubles(records)
    # Attempts shrink to one row per record before doubles are looked up.
    made = attempts.select("id", "record_id").distinct().groupBy("record_id").agg(F.count(F.lit(1)).alias("attempts"))
    made = under_kept_ids(made, replaced).groupBy(F.col("record_id").alias("id")).agg(F.sum("attempts").alias("attempts"))
    return merge_doubles(records, replaced, made)
