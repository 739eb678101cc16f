"""Search, lookup, paging and suggestion operators.

Search terms keep ``%`` and ``_`` live as wildcards (real reference codes
contain ``_``, and users rely on it). Every ordering ends with a unique key so
results are deterministic. Capped results use ``orderBy().limit()``, which keeps
at most the cap per partition; uncapped numbered listings use the range-sorted
``number_rows``.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_range
from ..functions.rules import is_located, note_missing
from ..functions.text import (
    division_key, division_upper_key, ilike_term, is_blank, strip, strip_accents,
    strip_or_null, trim_spaces, trimmed_or_null,
)
from .common import number_rows, page, top_k, top_k_per_group
from .reports import counted_attempts

# Record fields shown by the division search pages, in display order.
LISTING_FIELDS = (
    "id", "collection", "title", "code", "notation", "shelf", "registered_on", "located_on", "notes",
)
# Columns a division search may target; dates are searched as ISO text.
SEARCHABLE_COLUMNS = (
    "collection", "title", "code", "notation", "shelf", "registered_on", "located_on", "notes", "division",
)
# Columns the any-column search ORs over.
ANY_COLUMN_FIELDS = ("collection", "title", "code", "notation", "shelf", "notes", "division")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def _search_rows(df: DataFrame) -> DataFrame:
    return df.select(
        *LISTING_FIELDS,
        F.upper(trim_spaces("division")).alias("division"),
        is_located().alias("located"),
    )


def division_search(
    records: DataFrame, division: str, column: str | None, term: str | None, limit: int = 2000
) -> DataFrame:
    """Records of one division (upper-cased, trimmed match) whose ``column``
    contains ``term``; newest id first, at most ``limit`` rows.

    A blank term or a column outside ``SEARCHABLE_COLUMNS`` means no text filter.
    """
    rows = records.where(division_upper_key() == division.strip().upper())
    if term and term.strip() and column in SEARCHABLE_COLUMNS:
        rows = rows.where(ilike_term(_text(column), term))
    ranked = top_k(_search_rows(rows), [F.desc("id")], limit, name="pos")
    return ranked.select(F.col("pos").cast("int"), *LISTING_FIELDS, "division", "located")


def search_any_column(records: DataFrame, division: str, term: str | None, limit: int = 2000) -> DataFrame:
    """As ``division_search`` but the term may match any of seven text columns,
    each on its own (a match spanning two columns does not count)."""
    rows = records.where(division_upper_key() == division.strip().upper())
    if term and term.strip():
        cond = F.lit(False)
        for c in ANY_COLUMN_FIELDS:
            cond = cond | ilike_term(_text(c), term)
        rows = rows.where(cond)
    ranked = top_k(_search_rows(rows), [F.desc("id")], limit, name="pos")
    return ranked.select(F.col("pos").cast("int"), *LISTING_FIELDS, "division", "located")


def division_listing(records: DataFrame, division: str) -> DataFrame:
    """Every record of a division (trimmed, case-sensitive), newest id first, numbered."""
    rows = records.where(division_key() == division).select(*LISTING_FIELDS)
    return number_rows(rows, [F.desc("id")], kind="int").select("pos", *LISTING_FIELDS)


# ------------------------------------------------------------------ case files
CASE_FILE_FILTER_COLUMNS = ("card_id", "case_number", "ref_id", "parent_ref_id")


def search_case_files(
    case_files: DataFrame, card: str = "", number: str = "", ref: str = "", parent_ref: str = ""
) -> DataFrame:
    """AND of up to four substring filters over card id, case number and the two
    reference ids (integers compared as decimal text); blank filters are ignored."""
    out = case_files
    for column, term in zip(CASE_FILE_FILTER_COLUMNS, (card, number, ref, parent_ref)):
        if term and term.strip():
            out = out.where(ilike_term(F.col(column).cast("string"), term))
    return out


def missing_case_files(case_files: DataFrame) -> DataFrame:
    return case_files.where(note_missing())


def case_file_page(case_files: DataFrame, filters: dict, page_no: int, size: int = 20) -> DataFrame:
    """One page of filtered cards, numbered from 1 by card id (``row_num``)."""
    rows = search_case_files(case_files, **filters)
    cols = rows.columns
    p = page(rows, [F.asc("card_id")], offset=(max(page_no, 1) - 1) * size, size=size, name="row_num")
    return p.select(F.col("row_num").cast("long"), *cols)


def page_totals(filtered: DataFrame, page_no: int, size: int, min_pages: int) -> DataFrame:
    """Total, ceiling page count (at least ``min_pages``) and next-page flag."""
    total = filtered.agg(F.count(F.lit(1)).alias("total"))
    pages = F.greatest(F.ceil(F.col("total") / F.lit(size)).cast("long"), F.lit(min_pages).cast("long"))
    return total.select("total", pages.alias("pages")).select(
        "total", "pages", (F.lit(page_no) < F.col("pages")).alias("has_next")
    )


# ------------------------------------------------------------------ audit log
def search_audit(
    audit_log: DataFrame,
    q: str = "",
    entity_type: str = "",
    action: str = "",
    actor: str = "",
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Filter the audit log. Blank filters are ignored. The day range stays on
    the bare ``created_at`` column so it reaches the Parquet scan."""
    out = audit_log.where(day_range("created_at", date_from, date_to))
    if entity_type and entity_type.strip():
        out = out.where(F.col("entity_type") == entity_type.strip().upper())
    if action and action.strip():
        out = out.where(F.col("action") == action.strip().upper())
    if actor and actor.strip():
        out = out.where(ilike_term("created_by", actor.strip()))
    if q and q.strip():
        term = q.strip()
        cond = F.lit(False)
        for c in ("created_by", "action", "entity_type", "details"):
            cond = cond | F.coalesce(ilike_term(c, term), F.lit(False))
        out = out.where(cond)
    return out


def audit_page(audit_log: DataFrame, filters: dict, page_no: int, size: int = 25) -> DataFrame:
    rows = search_audit(audit_log, **filters)
    cols = rows.columns
    p = page(rows, [F.desc("created_at"), F.desc("id")], offset=(max(page_no, 1) - 1) * size, size=size)
    return p.select(F.col("pos").cast("int"), *cols)


def audit_facets(audit_log: DataFrame) -> DataFrame:
    """Sorted distinct entity types and actions of the whole log (NULL last)."""
    vals = audit_log.select(
        F.explode(
            F.array(
                F.struct(F.lit("entity_type").alias("facet"), F.col("entity_type").alias("value")),
                F.struct(F.lit("action").alias("facet"), F.col("action").alias("value")),
            )
        ).alias("f")
    ).select("f.facet", "f.value").distinct()
    return number_rows(vals, [F.asc_nulls_last("value")], partition_by=["facet"], kind="int").select("facet", "pos", "value")


# ------------------------------------------------------------------ legacy codes
LEGACY_DATA_COLUMNS = ("collection", "title", "code", "box", "bundle", "notes", "published")


def search_legacy(legacy: DataFrame, table: str, field: str, term: str | None, limit: int = 50) -> DataFrame:
    """Substring search in one legacy table; first ``limit`` rows by id."""
    if field not in LEGACY_DATA_COLUMNS:
        raise ValueError(f"unknown legacy field {field!r}")
    rows = legacy.where(F.col("source_table") == table)
    if term and term.strip():
        rows = rows.where(ilike_term(_text(field), term))
    rows = rows.drop("updated_at")
    p = top_k(rows, [F.asc("id")], limit, name="pos")
    return p.select(F.col("pos").cast("int"), "id", "source_table", *LEGACY_DATA_COLUMNS)


# ------------------------------------------------------------------ lookups
def lookup_exact(records: DataFrame, probes: DataFrame) -> DataFrame:
    """Probes ``(seq, code)`` with stripped codes, matched to the record holding
    exactly that code. Non-blank stored codes are unique, so a probe finds at
    most one record; blank probes never match."""
    p = probes.select("seq", strip("code").alias("code"))
    keyed = records.where(~is_blank("code")).select(F.col("code").alias("_code"), F.col("id").alias("record_id"))
    j = p.join(keyed, (p["code"] == keyed["_code"]) & (p["code"] != ""), "left")
    return j.select("seq", "code", F.col("record_id").isNotNull().alias("found"), "record_id")


def lookup_latest(records: DataFrame, probes: DataFrame) -> DataFrame:
    """Resolve probes ``(seq, code, notation)`` to the newest record (highest id)
    by normalized code, or by normalized notation when no code is given.

    Only records whose key is asked for are reduced to one row per key, with
    ``max(id)``, which aggregates partially and so tolerates keys shared by many.
    """
    p = probes.select("seq", strip_or_null("code").alias("_c"), strip_or_null("notation").alias("_n"))
    p = p.withColumn(
        "kind", F.when(F.col("_c").isNotNull(), "code").when(F.col("_n").isNotNull(), "notation").otherwise("rejected")
    ).withColumn(
        "_key", F.when(F.col("kind") == "code", F.upper("_c")).when(F.col("kind") == "notation", F.upper("_n"))
    )
    by_code = records.select(F.lit("code").alias("_kind"), F.upper(trim_spaces("code")).alias("_k"), "id")
    by_notation = records.select(F.lit("notation").alias("_kind"), F.upper(trim_spaces("notation")).alias("_k"), "id")
    latest = (
        by_code.unionByName(by_notation)
        .join(p.select(F.col("kind").alias("_kind"), F.col("_key").alias("_k")).distinct(), ["_kind", "_k"], "left_semi")
        .groupBy("_kind", "_k")
        .agg(F.max("id").alias("record_id"))
    )
    j = p.join(latest, (p["kind"] == latest["_kind"]) & (p["_key"] == latest["_k"]), "left")
    return j.select("seq", "kind", F.col("record_id").isNotNull().alias("found"), "record_id")


def attempt_history(attempts: DataFrame, records: DataFrame) -> DataFrame:
    """Each record's counted attempts, newest first (created_at, then id).

    One record can hold a large share of all attempts, so positions come from
    the range-sorted ``number_rows`` rather than a window per record.
    """
    counted = counted_attempts(attempts, notes=True).join(
        records.select(F.col("id").alias("record_id")), "record_id", "left_semi"
    )
    rows = counted.select(
        "record_id", "id", "status", F.coalesce(strip("note"), F.lit("")).alias("note"), "created_by", "created_at"
    )
    numbered = number_rows(rows, [F.desc("created_at"), F.desc("id")], partition_by=["record_id"], kind="int")
    return numbered.select("record_id", "pos", "id", "status", "note", "created_by", "created_at")


# ------------------------------------------------------------------ suggestions
_FEW_PREFIXES = 100_000


def _lead(prefix: Column) -> Column:
    """Literal part of a LIKE prefix, before its first wildcard."""
    return F.regexp_extract(prefix, r"^([^%_\\]*)", 1)


def suggest(values: DataFrame, prefixes: DataFrame, value_col: str, k: int = 20, min_len: int = 2) -> DataFrame:
    """Up to ``k`` distinct values per prefix, in code-point order, whose
    upper-case form starts with the stripped, upper-cased prefix ('_' and '%'
    live). Prefixes shorter than ``min_len`` after stripping get nothing.

    The join is an equi-join on the prefix's literal lead: each value is keyed
    by its upper-cased first ``n`` characters for every lead length ``n`` in use
    (a short, bounded list), then the full LIKE runs on the joined pairs. Of the
    matches, every batch of rows keeps its first ``k`` distinct values per prefix, so
    that no task holds all values of a short prefix. Up to ``_FEW_PREFIXES`` are broadcast, and
    the values stay where they are; with more, a lead shared by many values is an
    ordinary skewed equi-join that adaptive execution splits.
    """
    def first_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.drop_duplicates().sort_values(["prefix", "_v"]).groupby("prefix").head(k)

    p = prefixes.select(F.col("prefix"), F.upper(strip("prefix")).alias("_p"))
    p = p.where(F.length("_p") >= min_len).withColumn("_lead", _lead(F.col("_p")))
    # A backslash in a typed prefix is a literal character, not a LIKE escape.
    literal_bs = F.regexp_replace(F.col("_p"), r"\\", r"\\\\")
    p = p.withColumn("_n", F.length("_lead")).withColumn("_pattern", F.concat(literal_bs, F.lit("%")))
    counted = p.groupBy("_n").count().collect()
    lengths = sorted(r[0] for r in counted)
    if not lengths:
        return prefixes.sparkSession.createDataFrame([], f"prefix string, rank int, {value_col} string")
    v = values.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    v = v.withColumn("_u", F.upper("_v"))
    keyed = v.select(
        "_v", "_u", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_n")
    ).withColumn("_lead", F.expr("substring(_u, 1, _n)"))
    keyed = keyed.where(F.length("_u") >= F.col("_n"))
    p = F.broadcast(p) if sum(r[1] for r in counted) <= _FEW_PREFIXES else p
    j = p.join(keyed, ["_n", "_lead"], "inner").where(F.expr("_u LIKE _pattern"))
    first = j.select("prefix", "_v").mapInPandas(first_values, "prefix string, _v string")
    ranked = top_k_per_group(first.distinct(), ["prefix"], [F.asc("_v")], k)
    return ranked.select("prefix", F.col("rank").cast("int"), F.col("_v").alias(value_col))


def suggest_codes(records: DataFrame, prefixes: DataFrame, k: int = 20) -> DataFrame:
    """Codes taken untrimmed (non-NULL)."""
    return suggest(records.select("code"), prefixes, "code", k)


def suggest_notations(records: DataFrame, prefixes: DataFrame, k: int = 20) -> DataFrame:
    """Notations trimmed of spaces, blank ones excluded."""
    vals = records.select(trimmed_or_null("notation").alias("notation"))
    return suggest(vals, prefixes, "notation", k)


def page_count(total: int, size: int, min_pages: int = 0) -> int:
    return max(math.ceil(total / size), min_pages)


def users_filtered(users: DataFrame, name: str = "", department: str = "") -> DataFrame:
    """Users whose username contains ``name`` and department (NULL as '')
    contains ``department``; case-insensitive literal matches."""
    out = users
    if name:
        out = out.where(F.lower("username").contains(name.lower()))
    if department:
        out = out.where(F.lower(F.coalesce("department", F.lit(""))).contains(department.lower()))
    return out


def user_page(users: DataFrame, name: str, department: str, page_no: int, size: int = 25) -> DataFrame:
    """One page of filtered users by username; the page is clamped to the
    first and last page (1 when empty). ``pos`` is the position in the whole list."""
    rows = users_filtered(users, name, department)
    total = rows.count()
    last = max(page_count(total, size), 1)
    p = min(max(page_no, 1), last)
    out = page(rows, [F.asc("username"), F.asc("id")], offset=(p - 1) * size, size=size)
    return out.select(F.col("pos").cast("int"), "username", "is_admin", "department")


def user_directory(users: DataFrame) -> DataFrame:
    rows = users.select("id", "username", "is_admin", F.coalesce("department", F.lit("")).alias("department"))
    numbered = number_rows(rows, [F.asc("username"), F.asc("id")], kind="int")
    return numbered.select("pos", "username", "is_admin", "department")


def department_list(users: DataFrame) -> DataFrame:
    deps = users.where(F.col("department").isNotNull() & (F.col("department") != "")).select("department").distinct()
    return number_rows(deps, [F.asc("department")], kind="int").select("pos", "department")


# Sizes of the pieces by which code fragments find codes.
_PIECES = (8, 4, 2)


def match_fragments(records: DataFrame, fragments: DataFrame) -> DataFrame:
    """Every record whose code contains a fragment, ignoring case, with wildcards
    read as plain signs. ``fragments`` has distinct texts of two or more signs.

    Codes and fragments meet in an equi-join on pieces of equal size. Each
    fragment looks under its rarest piece only, so common ones bring no candidates.
    Codes are only cut into pieces of sizes that fragments look under, and while
    pieces are counted, no codes move with them.
    """
    def pieces(text: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - size + 1)
        cut = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))
        return F.when(F.length(text) >= size, cut).otherwise(F.array().cast("array<string>"))

    wanted = fragments.select("fragment", F.upper("fragment").alias("_f"))
    size = F.coalesce(*[F.when(F.length("_f") >= n, n) for n in _PIECES])
    sizes = sorted(r[0] for r in wanted.select(size).distinct().collect() if r[0])
    if not sizes:
        return fragments.select("fragment").join(records.select("id", "code"), F.lit(False))
    wanted = wanted.withColumn("_piece", F.explode(F.coalesce(*[F.when(size == n, pieces(F.col("_f"), n)) for n in sizes])))
    codes = records.where(F.col("code").isNotNull()).select("id", "code")
    codes = codes.withColumn("_piece", F.explode(F.concat(*[pieces(F.upper("code"), n) for n in sizes])))
    common = codes.groupBy("_piece").agg(F.count(F.lit(1)).alias("_codes"))
    rarest = wanted.join(common, "_piece").groupBy("fragment", "_f").agg(F.min_by("_piece", F.struct("_codes", "_piece")).alias("_piece"))
    return codes.join(rarest, "_piece").where(F.upper("code").contains(F.col("_f"))).select("fragment", "id", "code")


def missing_under_other_entry(records: DataFrame) -> DataFrame:
    """Missing records that a located record with another code seems to describe in other words.

    Descriptions are reworded, but the document's number and year and the names in
    them stay: two titles match if they share a number with its year and two names
    (capitalized words behind the first word; case and accents don't count). Titles
    without a number match nothing. One row per missing record, with the located
    record that shares most with it. Of the located records that share the same
    number and names, those with the first and the last code stand for all, so
    that common numbers don't multiply.
    """
    numbers = F.transform(
        F.regexp_extract_all("title", F.lit(r"(\d[\d.]*\s*/\s*\d{4})(?!\d)"), 1),
        lambda n: F.regexp_replace(F.regexp_replace(n, r"[\s.]", ""), "^0+(?=[0-9])", ""))
    names = F.array_sort(F.array_distinct(F.split(F.lower(strip_accents(
        F.array_join(F.regexp_extract_all("title", F.lit(r"(?<=[^\p{L}])(\p{Lu}\p{L}{2,})"), 1), " "))), " ")))
    titled = records.where(F.col("title").rlike(r"\d\s*/\s*\d{4}")).select(
        "id", F.upper(trimmed_or_null("code")).alias("code"), is_located().alias("located"), F.array_distinct(numbers).alias("numbers"),
        F.explode(F.array(names)).alias("names"))  # exploded so that the names are found once, not for every pair
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.concat_ws(" ", a, b))))
    keys = titled.select("id", "code", "located", F.explode("numbers").alias("number"), pairs.alias("pairs"))
    keys = keys.select("id", "code", "located", "number", F.explode("pairs").alias("names"))
    entry = F.struct(F.coalesce("code", F.lit("")).alias("code"), "id")
    found = keys.where("located").groupBy("number", "names").agg(F.array(F.min(entry), F.max(entry)).alias("entries"))
    other = keys.where("not located").join(found, ["number", "names"]).select("id", "code", F.explode(F.array_distinct("entries")).alias("other"))
    other = other.where((F.col("other.code") != F.coalesce("code", F.lit(""))) | F.col("code").isNull())
    shared = other.groupBy("id", F.col("other.id").alias("found_id")).agg(F.count(F.lit(1)).alias("shared"))
    best = shared.groupBy("id").agg(F.min_by("found_id", F.struct(-F.col("shared"), "found_id")).alias("found_id"))
    shown = ["code", "title", "notation", "shelf", "located_on"]
    located = records.select(F.col("id").alias("found_id"), *[F.col(c).alias(f"found_{c}") for c in shown])
    return best.join(records.select("id", "division", "code", "title"), "id").join(located, "found_id").select(
        "id", "division", "code", "title", "found_id", *[f"found_{c}" for c in shown])
