"""Structured Streaming forms of the on-arrival paths.

* ``stream_mark_found``  search attempts -> validated attempt log, audit rows and
  the catalogue's located flag, batch by batch;
* ``stream_daily_attempts``  attempts -> per-division daily counts, late rows
  included (no watermark drops them);
* ``stream_uploads``  upload files -> the catalogue, file by file, with the same
  result as the batch upload.

Every job is a ``foreachBatch`` sink whose outputs live in directories named by
batch id and are overwritten on replay, so a restarted query that re-runs a
batch rewrites the same place instead of appending twice.

Batches write change sets, not whole tables: the latest success per record,
the count increments per (division, day), the records an upload changed. Uploads
and counts scan the catalogue in each batch for the keys it names; the
``current_*`` readers compose base table plus committed change
sets on demand. The ids already seen live in Spark's state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ts_lit
from ..functions.rules import FOUND, accepted_status
from ..functions.text import division_key, strip
from ..operators import changes as C
from ..operators import ingest as I
from ..sources.tables import SCHEMAS


# ------------------------------------------------------------------ versions
def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def batch_path(base: str, batch_id: float) -> str:
    """The folder of a batch; a closing step after batch 3 has the id 3.5."""
    return f"{base.rstrip('/')}/batch={int(batch_id):012d}" + (".5" if batch_id % 1 else "")


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def committed_batches(spark: SparkSession, base: str, before: float | None = None) -> list[float]:
    """Ids of the batches completely written under ``base``, ascending."""
    fs, p = _fs_and_path(spark, base)
    ids = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                ids.append(float(name.split("=", 1)[1]))
    return sorted(n for n in ids if before is None or n < before)


def _read_batches(spark: SparkSession, base: str, schema, ids: list[float]) -> DataFrame:
    if not ids:
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch", F.lit(None).cast("double"))
    paths = [batch_path(base, n) for n in ids]
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).withColumn(
        "batch", F.regexp_extract(F.input_file_name(), r"batch=([\d.]+)", 1).cast("double")
    )


def read_deltas(spark: SparkSession, base: str, schema, before: float | None = None) -> DataFrame:
    """All committed change sets under ``base`` (``batch=<id>`` folders), with
    their batch id as column ``batch``; only batches below ``before`` if given."""
    return _read_batches(spark, base, schema, committed_batches(spark, base, before))


ATTEMPTS = SCHEMAS["attempts"]
RECORDS = SCHEMAS["records"]
SUCCESSES = "record_id long, created_by string, created_at timestamp_ntz, id long"


def _attempt_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(ATTEMPTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Redelivered attempts are copies of the same id; the state store keeps the
    # ids seen so a copy in a later batch is dropped too.
    return reader.parquet(source).dropDuplicates(["id"])


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


# ------------------------------------------------------------------ mark found
def stream_mark_found(
    spark: SparkSession,
    attempts_source: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Validate arriving attempts, append them, audit them and keep the
    catalogue's located flag current.

    Per batch: accepted attempts go to ``attempt_log``, rejected ones to
    ``rejected_attempts``, one REGISTRAR_TENTATIVA row per accepted attempt to
    ``audit``, and the batch's latest success per record to ``successes``.
    ``current_records_after_marks`` gives the catalogue with every success
    applied. The flag only ever turns on, so replays are harmless.
    """
    out = out_dir.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        st = accepted_status("status")
        checked = batch.select(
            "id", "record_id", st.alias("status"), F.coalesce(strip("note"), F.lit("")).alias("note"),
            "created_by", "created_at", F.col("status").alias("raw_status"),
        ).persist()
        accepted = checked.where(F.col("status").isNotNull()).drop("raw_status")
        _overwrite(accepted, batch_path(f"{out}/attempt_log", batch_id))
        _overwrite(checked.where(F.col("status").isNull()), batch_path(f"{out}/rejected_attempts", batch_id))
        audit = accepted.select(
            F.col("created_at"), F.col("created_by"), F.lit("TENTATIVA").alias("entity_type"),
            F.col("record_id").alias("entity_id"), F.lit("REGISTRAR_TENTATIVA").alias("action"),
            F.to_json(F.struct(F.col("status"), F.col("note").alias("observacao"))).alias("details"),
            F.col("id").alias("attempt_id"),
        )
        _overwrite(audit, batch_path(f"{out}/audit", batch_id))

        # The batch's latest success per record; the catalogue itself is not rewritten.
        wins = accepted.where((F.col("status") == FOUND) & F.col("record_id").isNotNull())
        delta = wins.groupBy("record_id").agg(
            F.max_by(F.struct("created_by", "created_at", "id"), F.struct("created_at", "id")).alias("_v")
        ).select("record_id", "_v.created_by", "_v.created_at", "_v.id")
        _overwrite(delta, batch_path(f"{out}/successes", batch_id))
        checked.unpersist()

    return _start(_attempt_stream(spark, attempts_source, max_files_per_trigger), run, checkpoint, trigger, "mark_found")


# ------------------------------------------------------------------ daily counts
DAILY = "division string, day date, attempts long, successful long"


def stream_daily_attempts(
    spark: SparkSession,
    attempts_source: str,
    records_path: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Running per-division daily counts of counted attempts, over all time.

    Late attempts are never dropped: each batch writes its increments and
    ``current_daily_attempts`` sums them. A batch is first reduced to one row
    per (record, day), so a record that draws a large share of the searches
    joins the catalogue as a few rows; only the catalogue's id and division
    columns are read.
    """
    out = out_dir.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        st = accepted_status("status")
        counted = batch.where(st.isNotNull() & F.col("record_id").isNotNull()).select(
            "record_id", F.to_date("created_at").alias("day"), (st == FOUND).alias("ok")
        )
        per_record = counted.groupBy("record_id", "day").agg(
            F.count(F.lit(1)).alias("attempts"), F.sum(F.col("ok").cast("long")).alias("successful")
        )
        recs = s.read.schema(RECORDS).parquet(records_path).select(
            F.col("id").alias("record_id"), division_key().alias("division")
        ).where(F.col("division").isNotNull())
        fresh = per_record.join(recs, "record_id").groupBy("division", "day").agg(
            F.sum("attempts").alias("attempts"), F.sum("successful").alias("successful")
        )
        _overwrite(fresh.select("division", "day", F.col("attempts").cast("long"), F.col("successful").cast("long")),
                   batch_path(f"{out}/counts", batch_id))

    return _start(_attempt_stream(spark, attempts_source, max_files_per_trigger), run, checkpoint, trigger, "daily_attempts")


# ------------------------------------------------------------------ uploads
UPLOAD_ROWS = SCHEMAS["upload_rows"]


def _latest_rows(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Base rows overlaid by their newest change-set row (highest batch)."""
    cols = base.columns
    newest = deltas.groupBy("id").agg(F.max_by(F.struct(*cols), "batch").alias("_r")).select("_r.*")
    return base.join(newest.select("id"), "id", "left_anti").unionByName(newest.select(*cols))


def stream_uploads(
    spark: SparkSession,
    rows_source: str,
    upload_files_path: str,
    records_path: str,
    out_dir: str,
    checkpoint: str,
    actor: str,
    now: dt.datetime,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Apply uploads to the catalogue once all their rows have arrived.

    Rows arrive in order of their upload's name, and an upload may be spread
    over many deliveries. So an upload is complete when a row of a later one
    arrives; until then its rows wait in ``held``. ``finish_uploads`` applies
    the last one when the stream has ended.

    Complete uploads run the batch pipeline against the current rows of the
    codes they name: rejected ones, also those without any row, go to
    ``quarantine`` with their reason, accepted ones are summarized in
    ``summary``, audited once in ``audit``, and the records they change or add
    are written to ``records_delta``. ``current_uploaded_records`` gives the
    catalogue with every change set applied. Rows that arrive after their
    upload was applied, or that belong to no registered upload, are kept in
    ``late_rows``.
    """
    stream = spark.readStream.schema(UPLOAD_ROWS)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    # The base catalogue does not change while the stream runs: its highest id
    # is read once here instead of on every batch.
    top = _highest_id(spark, records_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        _apply_uploads(batch, batch_id, False, upload_files_path, records_path, top, out_dir, actor, now)

    return _start(stream.parquet(rows_source), run, checkpoint, trigger, "uploads")


def finish_uploads(
    spark: SparkSession, upload_files_path: str, records_path: str, out_dir: str, actor: str, now: dt.datetime
) -> None:
    """Apply the uploads that still wait, once ``stream_uploads`` has stopped and
    no more of their rows will come. Running it again changes nothing."""
    done = committed_batches(spark, f"{out_dir.rstrip('/')}/applied")
    step = int(max(done, default=0)) + 0.5
    nothing = spark.createDataFrame([], UPLOAD_ROWS)
    top = _highest_id(spark, records_path)
    _apply_uploads(nothing, step, True, upload_files_path, records_path, top, out_dir, actor, now)


def _highest_id(spark: SparkSession, records_path: str) -> int:
    return spark.read.schema(RECORDS).parquet(records_path).agg(F.max("id")).first()[0] or 0


def _apply_uploads(
    arrived: DataFrame, step: float, finished: bool, upload_files_path: str, records_path: str, base_max: int,
    out_dir: str, actor: str, now: dt.datetime,
) -> None:
    s, out = arrived.sparkSession, out_dir.rstrip("/")
    applied = read_deltas(s, f"{out}/applied", "source_file string", before=step).select("source_file")
    # Each batch writes all rows that still wait, so only the last one's are read.
    held = _read_batches(s, f"{out}/held", UPLOAD_ROWS, committed_batches(s, f"{out}/held", step)[-1:]).drop("batch")
    waiting = held.unionByName(arrived.join(applied, "source_file", "left_anti")).persist()
    newest = waiting.agg(F.max("source_file")).first()[0]
    complete = F.lit(finished) | (F.col("source_file") < F.lit(newest))

    files = s.read.schema(SCHEMAS["upload_files"]).parquet(upload_files_path)
    files = files.where(complete).join(applied, "source_file", "left_anti").persist()
    rows = waiting.where(complete)
    late = arrived.join(applied, "source_file", "left_semi").unionByName(rows.join(files, "source_file", "left_anti"))
    _overwrite(late, batch_path(f"{out}/late_rows", step))

    if not files.isEmpty():
        _apply_complete(files, rows, step, records_path, base_max, out, actor, now)
    _overwrite(waiting.where(~complete), batch_path(f"{out}/held", step))
    # Written last: it marks the batch's uploads as applied.
    _overwrite(files.select("source_file").distinct(), batch_path(f"{out}/applied", step))
    files.unpersist()
    waiting.unpersist()


def _apply_complete(
    files: DataFrame, rows: DataFrame, step: float, records_path: str, base_max: int, out: str, actor: str,
    now: dt.datetime,
) -> None:
    """Write what the uploads in ``files``, whose rows are all there, change and report."""
    s = files.sparkSession
    prepared = I.prepare_upload(files, rows)
    codes = prepared.valid.select("code").distinct()
    base = s.read.schema(RECORDS).parquet(records_path)
    deltas = read_deltas(s, f"{out}/records_delta", RECORDS, before=step)
    # Current rows of the codes this batch names only, and the highest id in use.
    touched = _latest_rows(base.join(codes, "code", "left_semi"), deltas.join(codes, "code", "left_semi"))
    top = F.greatest(
        F.lit(base_max).cast("long"), deltas.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ).cast("long")
    assigned = I.assign_codes(touched, prepared.valid, files, max_id=top).persist()
    outcomes = I.upsert_records(prepared.valid, assigned)
    summary = I.ingest_summary(prepared.checked, prepared.clean, outcomes)
    _overwrite(prepared.checked.where(~F.col("accepted")), batch_path(f"{out}/quarantine", step))
    audit = summary.select(
        ts_lit(now).alias("created_at"), F.lit(actor).alias("created_by"), F.lit("REGISTRO").alias("entity_type"),
        F.lit(None).cast("long").alias("entity_id"), F.lit("UPLOAD_PLANILHA").alias("action"),
        F.to_json(F.struct(
            F.col("source_file").alias("origem"), F.col("valid_rows").alias("total_linhas_validas"),
            F.col("skipped_rows").alias("linhas_ignoradas"), F.col("inserted").alias("inseridos"),
            F.col("updated").alias("atualizados"),
        )).alias("details"),
    )
    _overwrite(audit, batch_path(f"{out}/audit", step))
    _overwrite(I.upload_changes(touched, assigned, actor, now), batch_path(f"{out}/records_delta", step))
    _overwrite(summary, batch_path(f"{out}/summary", step))
    assigned.unpersist()


def current_records_after_marks(spark: SparkSession, records_path: str, out_dir: str) -> DataFrame:
    """The catalogue with every success seen by ``stream_mark_found`` applied."""
    succ = read_deltas(spark, f"{out_dir.rstrip('/')}/successes", SUCCESSES)
    as_attempts = succ.select("id", "record_id", F.lit(FOUND).alias("status"), "created_by", "created_at")
    return C.mark_found(spark.read.schema(RECORDS).parquet(records_path), as_attempts)


def current_daily_attempts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-division daily counts summed over every committed batch."""
    inc = read_deltas(spark, f"{out_dir.rstrip('/')}/counts", DAILY)
    return inc.groupBy("division", "day").agg(
        F.sum("attempts").cast("long").alias("attempts"), F.sum("successful").cast("long").alias("successful")
    )


def current_uploaded_records(spark: SparkSession, records_path: str, out_dir: str) -> DataFrame:
    """The catalogue with every committed upload change set applied."""
    base = spark.read.schema(RECORDS).parquet(records_path)
    return _latest_rows(base, read_deltas(spark, f"{out_dir.rstrip('/')}/records_delta", RECORDS))


def compact_uploaded_records(spark: SparkSession, records_path: str, out_dir: str, new_base: str) -> str:
    """Fold every committed upload change set into a new catalogue version at
    ``new_base`` (refusing to overwrite). Later streams can start from it with a
    fresh output folder, so reads stop growing with the number of batches."""
    current = current_uploaded_records(spark, records_path, out_dir)
    current.write.mode("errorifexists").parquet(new_base)
    return new_base


def compact_successes(spark: SparkSession, out_dir: str, new_dir: str) -> str:
    """Fold every committed success change set of ``stream_mark_found`` into one
    (latest success per record) at ``new_dir``, refusing to overwrite."""
    succ = read_deltas(spark, f"{out_dir.rstrip('/')}/successes", SUCCESSES)
    latest = succ.groupBy("record_id").agg(
        F.max_by(F.struct("created_by", "created_at", "id"), F.struct("created_at", "id")).alias("_v")
    ).select("record_id", "_v.created_by", "_v.created_at", "_v.id")
    latest.write.mode("errorifexists").parquet(new_dir)
    return new_dir


def compact_daily_attempts(spark: SparkSession, out_dir: str, new_dir: str) -> str:
    """Sum every committed count increment of ``stream_daily_attempts`` into one
    table at ``new_dir``, refusing to overwrite."""
    current_daily_attempts(spark, out_dir).write.mode("errorifexists").parquet(new_dir)
    return new_dir
