"""Dashboard reports: located/missing KPIs, calendar series and rankings.

All figures are single aggregation passes with conditional counts, so one scan
answers a whole KPI set. Calendar series aggregate first and only then join the
small aggregate to a day or month spine, which keeps the join tiny at any
catalogue size. Rankings use ``orderBy().limit()`` (bounded per partition) or a
per-group ``row_number() <= k`` (partial ``WindowGroupLimit``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import add_months, as_date, filter_period, trailing_year_start, ts_lit
from ..functions.rules import (
    FOUND, accepted_status, count_if, exact_note_missing, flag_missing, is_located,
    located_true, normalized_status, note_missing, percent,
)
from ..functions.text import division_key, division_upper_key, format_count_br, is_blank, trim_spaces
from .common import day_spine, month_spine, number_rows, running_totals, top_k, top_k_per_group

NO_NOTATION = "Sem notação"  # label shown for records without a notation


# --------------------------------------------------------------------- attempts
def counted_attempts(attempts: DataFrame, notes: bool = False) -> DataFrame:
    """Search attempts as counted by reports: one row per id, known statuses only,
    with ``status`` normalized and a ``successful`` flag. The long notes are only kept on request."""
    st = accepted_status("status")
    # Copies of an id are identical rows, so a row-level distinct removes them;
    # unlike dropDuplicates(["id"]) it plans as a hash aggregate.
    return (
        (attempts if notes else attempts.drop("note")).distinct()
        .withColumn("status", st)
        .where(F.col("status").isNotNull())
        .withColumn("successful", F.col("status") == FOUND)
    )


def _attempt_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"), count_if(F.col("successful")).alias("successful")
    )


# ------------------------------------------------------------------ whole table
def note_kpis(records: DataFrame) -> DataFrame:
    agg = records.agg(F.count(F.lit(1)).alias("total"), count_if(note_missing()).alias("missing"))
    return agg.select("total", "missing", percent("missing", "total").alias("pct_missing"))


def count_divisions(records: DataFrame) -> DataFrame:
    return records.agg(F.count_distinct(division_key()).alias("divisions"))


def flag_kpis(records: DataFrame) -> DataFrame:
    agg = records.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(is_located()).alias("located"),
        count_if(flag_missing()).alias("missing"),
    )
    return agg.select("total", "located", "missing", percent("missing", "total").alias("pct_missing"))


def home_summary(records: DataFrame) -> DataFrame:
    """Note and flag KPIs and the division count in one scan."""
    agg = records.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(note_missing()).alias("note_missing"),
        count_if(is_located()).alias("located"),
        count_if(flag_missing()).alias("flag_missing"),
        F.count_distinct(division_key()).alias("divisions"),
    )
    return agg.select(
        "total", "note_missing", percent("note_missing", "total").alias("pct_note_missing"),
        "located", "flag_missing", percent("flag_missing", "total").alias("pct_flag_missing"),
        "divisions",
    )


def missing_rate_by_division(records: DataFrame) -> DataFrame:
    """Per raw division value (padded and cased variants stay apart)."""
    agg = (
        records.where(~is_blank("division"))
        .groupBy(F.col("division").alias("division_raw"))
        .agg(count_if(note_missing()).alias("missing"), F.count(F.lit(1)).alias("total"))
    )
    return agg.select(
        "division_raw", trim_spaces("division_raw").alias("division"), "missing", "total",
        percent("missing", "total").alias("pct_missing"),
    )


def missing_by_date(records: DataFrame) -> DataFrame:
    """Note-missing count per registration date; dates with none missing show 0."""
    return (
        records.where(F.col("registered_on").isNotNull())
        .groupBy("registered_on")
        .agg(count_if(note_missing()).alias("missing"))
    )


def top_notations(records: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        records.where(~is_blank("notation"))
        .groupBy(F.col("notation").alias("notation_raw"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    ranked = top_k(counts, [F.desc("total"), F.asc("notation_raw")], k, name="rank")
    return ranked.select(
        F.col("rank").cast("int"), "notation_raw", trim_spaces("notation_raw").alias("notation"), "total"
    )


def top_missing_divisions(records: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        records.where(note_missing() & ~is_blank("division"))
        .groupBy(F.col("division").alias("division_raw"))
        .agg(F.count(F.lit(1)).alias("missing"))
    )
    ranked = top_k(counts, [F.desc("missing"), F.asc("division_raw")], k, name="rank")
    return ranked.select(
        F.col("rank").cast("int"), "division_raw", trim_spaces("division_raw").alias("division"), "missing"
    )


def top_divisions(records: DataFrame, k: int = 10) -> DataFrame:
    """Largest divisions after trimming and upper-casing (variants merge)."""
    counts = (
        records.select(division_upper_key().alias("division"), "located")
        .where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(
            F.count(F.lit(1)).alias("total"),
            count_if(is_located()).alias("located"),
            count_if(flag_missing()).alias("missing"),
        )
    )
    ranked = top_k(counts, [F.desc("total"), F.asc("division")], k, name="rank")
    return ranked.select(F.col("rank").cast("int"), "division", "total", "located", "missing")


def format_counts_br(records: DataFrame) -> DataFrame:
    counts = (
        records.select(division_upper_key().alias("division"))
        .where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return counts.select("division", "total", format_count_br("total").alias("total_br"))


# ------------------------------------------------------------- calendar series
def monthly_intake(records: DataFrame, as_of: str | dt.date, months: int = 12) -> DataFrame:
    """Located and flag-missing records by month of insertion, zero-filled,
    exactly ``months`` rows ending at the month of ``as_of``."""
    spark = records.sparkSession
    last = as_date(as_of).replace(day=1)
    first = add_months(last, -(months - 1))
    lo, hi = dt.datetime.combine(first, dt.time()), dt.datetime.combine(add_months(last, 1), dt.time())
    agg = (
        records.where((F.col("inserted_at") >= ts_lit(lo)) & (F.col("inserted_at") < ts_lit(hi)))
        .groupBy(F.trunc(F.to_date("inserted_at"), "month").alias("month"))
        .agg(count_if(is_located()).alias("located"), count_if(flag_missing()).alias("missing"))
    )
    spine = month_spine(spark, first, last)
    out = spine.join(F.broadcast(agg), "month", "left")
    return out.select(
        "month",
        F.date_format("month", "MM/yyyy").alias("label"),
        F.coalesce("located", F.lit(0).cast("long")).alias("located"),
        F.coalesce("missing", F.lit(0).cast("long")).alias("missing"),
    ).coalesce(1).sortWithinPartitions("month")  # a dozen rows: ordered without a shuffle


def daily_attempts(attempts: DataFrame, as_of: str | dt.date, days: int = 60) -> DataFrame:
    """All and successful counted attempts per day, exactly ``days`` rows ending
    at ``as_of``; orphan attempts count."""
    spark = attempts.sparkSession
    last = as_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    lo, hi = dt.datetime.combine(first, dt.time()), dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    window = attempts.where((F.col("created_at") >= ts_lit(lo)) & (F.col("created_at") < ts_lit(hi)))
    agg = _attempt_counts(counted_attempts(window).withColumn("day", F.to_date("created_at")), ["day"])
    spine = day_spine(spark, first, last)
    out = spine.join(F.broadcast(agg), "day", "left")
    return out.select(
        "day",
        F.date_format("day", "dd/MM").alias("label"),
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        F.coalesce("successful", F.lit(0).cast("long")).alias("successful"),
    ).coalesce(1).sortWithinPartitions("day")  # at most a few hundred rows: ordered without a shuffle


def finds_this_month(records: DataFrame, as_of: str | dt.date, k: int = 200) -> DataFrame:
    d = as_date(as_of)
    first = d.replace(day=1)
    last = add_months(first, 1) - dt.timedelta(days=1)
    found = records.where(
        located_true() & (F.col("located_on") >= F.lit(first)) & (F.col("located_on") <= F.lit(last))
    ).select(
        "id", "code", "title", F.upper(trim_spaces("division")).alias("division"), "located_on", "updated_by"
    )
    ranked = top_k(found, [F.desc("located_on"), F.desc("id")], k, name="pos")
    return ranked.select(
        F.col("pos").cast("int"), "id", "code", "title", "division", "located_on", "updated_by"
    )


# ------------------------------------------------------------------ per division
def _with_division(records: DataFrame) -> DataFrame:
    """Records keyed by trimmed, case-kept division; blank divisions left out."""
    return records.withColumn("_division", division_key()).where(F.col("_division").isNotNull())


def division_flag_kpis(records: DataFrame) -> DataFrame:
    agg = _with_division(records).groupBy(F.col("_division").alias("division")).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(is_located()).alias("located"),
        count_if(flag_missing()).alias("missing"),
    )
    return agg.select("division", "total", "located", "missing", percent("missing", "total").alias("pct_missing"))


def division_daily_intake(records: DataFrame, as_of: str | dt.date) -> DataFrame:
    return (
        _with_division(records.where(filter_period("inserted_at", "trailing_year", as_of)))
        .groupBy(F.col("_division").alias("division"), F.to_date("inserted_at").alias("day"))
        .agg(count_if(is_located()).alias("located"), count_if(flag_missing()).alias("missing"))
    )


def division_daily_finds(records: DataFrame, as_of: str | dt.date) -> DataFrame:
    start = trailing_year_start(as_of).date()
    return (
        _with_division(records.where(located_true() & (F.col("located_on") >= F.lit(start))))
        .groupBy(F.col("_division").alias("division"), "located_on")
        .agg(F.count(F.lit(1)).alias("found"))
    )


def division_note_cards(records: DataFrame) -> DataFrame:
    agg = _with_division(records).groupBy(F.col("_division").alias("division")).agg(
        F.count(F.lit(1)).alias("total"), count_if(exact_note_missing()).alias("missing")
    )
    return agg.select(
        "division", "total", "missing", (F.col("total") - F.col("missing")).alias("remainder"),
        percent("missing", "total", scale=1).alias("pct_missing"),
    )


def division_note_split(records: DataFrame) -> DataFrame:
    agg = _with_division(records).groupBy(F.col("_division").alias("division")).agg(
        F.count(F.lit(1)).alias("total"), count_if(note_missing()).alias("missing")
    )
    return agg.select("division", (F.col("total") - F.col("missing")).alias("located"), "missing")


def division_missing_by_date(records: DataFrame) -> DataFrame:
    return (
        _with_division(records.where(F.col("registered_on").isNotNull()))
        .groupBy(F.col("_division").alias("division"), "registered_on")
        .agg(count_if(note_missing()).alias("missing"))
    )


def division_top_notations(records: DataFrame, k: int = 10) -> DataFrame:
    notation = F.when(F.col("notation").isNull() | (F.col("notation") == ""), F.lit(NO_NOTATION)).otherwise(
        F.col("notation")
    )
    counts = (
        _with_division(records)
        .groupBy(F.col("_division").alias("division"), notation.alias("notation"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    ranked = top_k_per_group(counts, ["division"], [F.desc("total"), F.asc("notation")], k)
    return ranked.select("division", F.col("rank").cast("int"), "notation", "total")


def division_recent_finds(records: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every find of the trailing year per division, numbered newest first.

    Uncapped, and a division is a large share of the catalogue, so numbering is
    done with the range-partitioned ``number_rows`` rather than one task per
    division.
    """
    start = trailing_year_start(as_of).date()
    cols = records.columns
    found = _with_division(records.where(located_true() & (F.col("located_on") >= F.lit(start))))
    found = found.withColumnRenamed("_division", "division_key")
    numbered = number_rows(found, [F.desc("located_on"), F.desc("id")], partition_by=["division_key"], kind="int")
    return numbered.select("division_key", "pos", *cols)


def division_daily_attempts(attempts: DataFrame, records: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Counted attempts of the trailing year per division and day.

    Attempts are first reduced to one row per (record, day), so a record that
    attracts a large share of the searches joins as a handful of rows.
    """
    counted = counted_attempts(attempts.where(filter_period("created_at", "trailing_year", as_of)))
    per_record = _attempt_counts(
        counted.withColumn("day", F.to_date("created_at")).where(F.col("record_id").isNotNull()),
        ["record_id", "day"],
    )
    recs = _with_division(records.select("id", "division")).select(F.col("id").alias("record_id"), "_division")
    joined = per_record.join(recs, "record_id", "inner")
    return joined.groupBy(F.col("_division").alias("division"), "day").agg(
        F.sum("attempts").cast("long").alias("attempts"), F.sum("successful").cast("long").alias("successful")
    )


def division_overview(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Flag, note and exact-note counts per division plus all-time attempts on
    its records. Attempts are pre-aggregated per record before the join."""
    per_record = _attempt_counts(counted_attempts(attempts).where(F.col("record_id").isNotNull()), ["record_id"])
    recs = _with_division(records)
    joined = recs.join(per_record, recs["id"] == per_record["record_id"], "left")
    agg = joined.groupBy(F.col("_division").alias("division")).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(is_located()).alias("located"),
        count_if(flag_missing()).alias("flag_missing"),
        count_if(note_missing()).alias("note_missing"),
        count_if(exact_note_missing()).alias("exact_missing"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.coalesce(F.sum("successful"), F.lit(0)).cast("long").alias("successful"),
    )
    return agg.select(
        "division", "total", "located", "flag_missing",
        percent("flag_missing", "total").alias("pct_flag_missing"),
        "note_missing", "exact_missing", "attempts", "successful",
    )


def missing_with_attempts(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Flag-missing records with their attempt count, successes and latest attempt."""
    counted = counted_attempts(attempts).where(F.col("record_id").isNotNull())
    order = F.struct("created_at", "id")
    per_record = counted.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(F.col("successful")).alias("successful"),
        F.max_by(F.struct("status", "created_at"), order).alias("_last"),
    )
    missing = records.where(flag_missing()).select("id", "code", trim_spaces("division").alias("division"))
    joined = missing.join(per_record, missing["id"] == per_record["record_id"], "left")
    return joined.select(
        "id", "code", "division",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        F.coalesce("successful", F.lit(0).cast("long")).alias("successful"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.created_at").alias("last_attempt_at"),
    )


# ---------------------------------------------------------------- static report
def publication_split(catalogue: DataFrame) -> DataFrame:
    """Published and unpublished shares of the legacy catalogue."""
    p = F.upper(trim_spaces("published"))
    agg = catalogue.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(p.isin("SIM", "S")).alias("published"),
        count_if(p.isin("NÃO", "NAO", "N")).alias("unpublished"),
    )
    return agg.select(
        "total", "published", "unpublished",
        (F.col("total") - F.col("published") - F.col("unpublished")).alias("unknown"),
        percent("published", "total").alias("pct_published"),
        percent("unpublished", "total").alias("pct_unpublished"),
    )


def missing_share(records: DataFrame, divisions=("DIJUD", "DIPEX", "DIDAS")) -> DataFrame:
    """Each chosen division's share of all note-missing records, plus a subtotal."""
    key = division_upper_key()
    agg = records.where(note_missing()).agg(
        F.count(F.lit(1)).alias("_all"), *[count_if(F.coalesce(key == d, F.lit(False))).alias(d) for d in divisions]
    )
    stack = ", ".join(f"'{d}', `{d}`" for d in divisions)
    per = agg.select("_all", F.expr(f"stack({len(divisions)}, {stack}) as (division, missing)"))
    sub = agg.select("_all", F.lit("subtotal").alias("division"), sum(F.col(d) for d in divisions).alias("missing"))
    out = per.unionByName(sub)
    return out.select("division", F.col("missing").cast("long"), percent("missing", "_all", scale=1).alias("pct"))


def catalogue_coverage(case_files: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Missing case-file count as a rate of the legacy catalogue and of the
    case-file table (three and two decimals). The catalogue size enters as a
    scalar subquery, so no join is needed."""
    cat_total = catalogue.agg(F.count(F.lit(1))).scalar()
    cf = case_files.agg(F.count(F.lit(1)).alias("cf_total"), count_if(note_missing()).alias("m")).withColumn(
        "cat_total", cat_total
    )
    a = cf.select(
        F.lit("catalogue").alias("population"), F.col("m").alias("missing"),
        F.col("cat_total").alias("total"), percent("m", "cat_total", scale=3).alias("pct"),
    )
    b = cf.select(
        F.lit("case_files").alias("population"), F.col("m").alias("missing"),
        F.col("cf_total").alias("total"), percent("m", "cf_total", scale=2).alias("pct"),
    )
    return a.unionByName(b)


def case_file_kpis(case_files: DataFrame) -> DataFrame:
    agg = case_files.agg(F.count(F.lit(1)).alias("total"), count_if(note_missing()).alias("missing"))
    return agg.select("total", "missing", percent("missing", "total").alias("pct_missing"))


# ------------------------------------------------------------------ data quality
def normalized_code_collisions(records: DataFrame) -> DataFrame:
    norm = F.upper(trim_spaces("code"))
    keyed = records.where(~is_blank("code")).select("id", "code", norm.alias("norm_code"))
    agg = keyed.groupBy("norm_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_set("code")).alias("variants"),
    )
    return agg.where(F.col("records") >= 2)


def redelivered_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def approx_daily_searchers(attempts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct searchers per day, from a sketch of ``2**lg_k`` registers (relative
    error below 1%; days of few searchers are exact). Redelivered copies don't change it."""
    counted = attempts.where(accepted_status("status").isNotNull())
    return counted.groupBy(F.to_date("created_at").alias("day")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("created_by", F.lit(lg_k))), F.lit(0)).cast("double").alias("searchers")
    )


def approx_top_notations(records: DataFrame, k: int = 10, max_items: int = 100_000) -> DataFrame:
    """Frequent-items sketch of the trimmed notations; each partition keeps a
    bounded sketch and the sketches merge, so no exact count table is built."""
    vals = records.select(trim_spaces("notation").alias("notation")).where(~is_blank("notation"))
    agg = vals.agg(F.expr(f"approx_top_k(notation, {int(k)}, {int(max_items)})").alias("top"))
    return agg.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("notation"), F.col("t.count").cast("double").alias("total")
    )


def distinct_divisions(records: DataFrame) -> DataFrame:
    """Sorted distinct non-blank divisions in raw, trimmed and upper-trimmed forms."""
    vals = records.where(~is_blank("division")).select("division").distinct()
    forms = vals.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("mode"), F.col("division").alias("division")),
                F.struct(F.lit("trimmed").alias("mode"), trim_spaces("division").alias("division")),
                F.struct(F.lit("upper_trimmed").alias("mode"), F.upper(trim_spaces("division")).alias("division")),
            )
        ).alias("f")
    ).select("f.mode", "f.division").distinct()
    return number_rows(forms, [F.asc("division")], partition_by=["mode"], kind="int").select("mode", "pos", "division")


def search_success_by_division(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per division: records searched at least once, records with a successful
    search, the success rate, and how many searched records are still missing
    by the flag. Attempts are reduced to one row per record before the join."""
    per_record = counted_attempts(attempts).where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.bool_or("successful").alias("_hit")
    )
    recs = _with_division(records.select("id", "division", "located"))
    joined = recs.join(per_record, recs["id"] == per_record["record_id"], "inner")
    agg = joined.groupBy(F.col("_division").alias("division")).agg(
        F.count(F.lit(1)).alias("searched"),
        count_if(F.col("_hit")).alias("found_by_search"),
        count_if(flag_missing()).alias("still_missing"),
    )
    return agg.select(
        "division", "searched", "found_by_search", percent("found_by_search", "searched").alias("pct_found"),
        "still_missing",
    )


def stale_missing(records: DataFrame, attempts: DataFrame, as_of: str | dt.date, days: int = 180) -> DataFrame:
    """Flag-missing records whose last counted search is older than ``days``
    before ``as_of`` (or that were never searched): the reading room's queue,
    oldest search first (never searched first of all), then by id."""
    cutoff = dt.datetime.combine(as_date(as_of) - dt.timedelta(days=days), dt.time())
    last = counted_attempts(attempts).where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.max("created_at").alias("last_attempt_at")
    )
    missing = records.where(flag_missing()).select("id", "code", trim_spaces("division").alias("division"))
    j = missing.join(last, missing["id"] == last["record_id"], "left")
    stale = j.where(F.col("last_attempt_at").isNull() | (F.col("last_attempt_at") < ts_lit(cutoff)))
    numbered = number_rows(stale, [F.asc_nulls_first("last_attempt_at"), F.asc("id")], kind="int")
    return numbered.select("pos", "id", "code", "division", "last_attempt_at")


def searcher_ranking(attempts: DataFrame, as_of: str | dt.date, days: int = 30, k: int = 10) -> DataFrame:
    """The k users with most counted searches in the ``days`` days ending at
    ``as_of``, with their successes; ties by username."""
    last = as_date(as_of)
    lo = dt.datetime.combine(last - dt.timedelta(days=days - 1), dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    window = attempts.where((F.col("created_at") >= ts_lit(lo)) & (F.col("created_at") < ts_lit(hi)))
    per_user = _attempt_counts(counted_attempts(window).where(F.col("created_by").isNotNull()), ["created_by"])
    ranked = top_k(per_user, [F.desc("attempts"), F.asc("created_by")], k, name="rank")
    return ranked.select(F.col("rank").cast("int"), F.col("created_by").alias("username"), "attempts", "successful")


def _spellings(records: DataFrame) -> DataFrame:
    """Each stored division and notation that isn't blank, with its records and the missing ones among them."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("stored")) for c in ("division", "notation")]
    rows = records.select(note_missing().alias("_missing"), F.explode(F.array(*fields)).alias("f")).select("f.*", "_missing")
    return rows.where(~is_blank("stored")).groupBy("field", "stored").agg(
        F.count(F.lit(1)).alias("records"), count_if(F.col("_missing")).alias("missing")
    )


def merge_variants(records: DataFrame) -> DataFrame:
    """Divisions and notations whose spellings differ only by case and outer spaces,
    merged: the spelling most records have (``keep``), how many stored ones there
    are, and the missing rate. Counts shrink at every step, so no value is a hot key."""
    trimmed = _spellings(records).groupBy("field", trim_spaces("stored").alias("spelling")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("records").alias("records"), F.sum("missing").alias("missing")
    )
    merged = trimmed.groupBy("field", F.upper("spelling").alias("value")).agg(
        F.min_by("spelling", F.struct(-F.col("records"), "spelling")).alias("keep"),
        F.sum("spellings").alias("spellings"), F.sum("records").alias("records"), F.sum("missing").alias("missing"),
    )
    return merged.select("*", percent("missing", "records").alias("pct_missing"))


def spelling_map(records: DataFrame) -> DataFrame:
    """``field``, ``stored`` and the spelling to ``keep`` for every stored division and notation."""
    stored = _spellings(records).select("field", "stored", F.upper(trim_spaces("stored")).alias("value"))
    return stored.join(merge_variants(records).select("field", "value", "keep"), ["field", "value"]).select("field", "stored", "keep")


def _in_days(interval: Column) -> Column:
    part = lambda unit: F.extract(F.lit(unit), interval).cast("double")
    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")) / 86400


def search_cohorts(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Searched records by month of their first search and by division: how many
    turned up, how many within 30 and 90 days, and the median delay in days.

    The median comes from distributed numbering, so no cohort sits in one task.
    """
    per_record = counted_attempts(attempts).where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.min("created_at").alias("_first"), F.min(F.when(F.col("successful"), F.col("created_at"))).alias("_found")
    )
    division = F.coalesce(division_upper_key(), F.lit(""))
    searched = records.select(F.col("id").alias("record_id"), division.alias("division")).join(per_record, "record_id").select(
        "record_id", F.to_date(F.date_trunc("month", "_first")).alias("month"), "division", (F.col("_found") - F.col("_first")).alias("_delay")
    )
    cohort = ["month", "division"]
    within = lambda days: count_if(F.col("_delay") <= F.expr(f"INTERVAL '{days}' DAY"))
    counts = searched.groupBy(*cohort).agg(
        F.count(F.lit(1)).alias("searched"), F.count("_delay").alias("found"), within(30).alias("found_30"), within(90).alias("found_90")
    )
    placed = number_rows(searched.where(F.col("_delay").isNotNull()), [F.asc("_delay"), F.asc("record_id")], partition_by=cohort)
    # The middle row, or the middle two.
    middle = placed.join(counts.select(*cohort, "found"), cohort).where(F.abs(2 * F.col("pos") - F.col("found") - 1) <= 1)
    medians = middle.groupBy(*cohort).agg(F.avg(_in_days(F.col("_delay"))).alias("median_days"))
    return counts.join(medians, cohort, "left")


def follow_searches(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every search for a record, from its first attempt to the find that ends it.

    The attempt after a find begins the record's next search; a search without a
    find is still open. Attempts for unknown records are left out.
    """
    rows = counted_attempts(attempts).withColumn("found", F.col("successful").cast("long"))
    placed = running_totals(rows, ["record_id"], "created_at", ["created_at", "id"], ["found"])
    searches = placed.groupBy("record_id", (F.col("found_so_far") - F.col("found") + 1).alias("search_no")).agg(
        F.min("created_at").alias("started_at"), F.max(F.when(F.col("successful"), F.col("created_at"))).alias("found_at"),
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("created_by").alias("searchers"),
    )
    return searches.join(records.select(F.col("id").alias("record_id")), "record_id", "left_semi")


def missing_backlog(records: DataFrame, attempts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per division and month of the year that ends with ``as_of``'s month: records in
    the catalogue at the month's end, and those of them not found by then.

    A located record without a date counts as found on the day of its first
    successful attempt, and as never missing if it has none.
    """
    last = as_date(as_of)
    first, after = F.lit(add_months(last, -11)), F.lit(add_months(last, 1))
    month = lambda c: F.least(F.greatest(F.trunc(c, "month"), first), after)
    known = records.select("id", division_upper_key().alias("division"), "inserted_at", "located", "located_on").where("division is not null")
    undated = located_true() & F.col("located_on").isNull()
    finds = attempts.where(normalized_status() == FOUND).groupBy(F.col("record_id").alias("id")).agg(
        F.to_date(F.min("created_at")).alias("_found_on"))
    # Only undated finds need the attempts.
    dated = known.where(~F.coalesce(undated, F.lit(False))).withColumn("_found_on", F.col("located_on"))
    known = dated.unionByName(known.where(undated).join(finds, "id", "left"))
    spans = known.groupBy(
        "division", F.coalesce(month(F.to_date("inserted_at")), first).alias("_entered"),
        F.when(is_located(), F.coalesce(month("_found_on"), first)).otherwise(after).alias("_found"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    # At most 13 x 13 rows per division are left to repeat for each month.
    months = spans.withColumn("month", F.explode(F.sequence(first, F.lit(add_months(last, 0)), F.expr("interval 1 month"))))
    there = F.col("_entered") <= F.col("month")
    total = lambda cond: F.sum(F.when(cond, F.col("_n")).otherwise(0))
    return months.groupBy("month", "division").agg(
        total(there).alias("records"), total(there & (F.col("_found") > F.col("month"))).alias("missing"))
