"""Streaming jobs end equal to their batch forms, across a stop and restart."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from shelfspark.operators import changes as C
from shelfspark.operators import reports as R
from shelfspark.plans import changes as plans_changes
from shelfspark.sources.tables import RECORD_COLUMNS, SCHEMAS, read_table, table_path
from shelfspark.streaming import jobs as J

NOW = dt.datetime(2026, 6, 30, 12, 0, 0)


def _stage(df, key, parts, folder):
    df.repartitionByRange(parts, *key).sortWithinPartitions(*key).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return [os.path.join(folder, f) for f in files]


def _two_rounds(paths, inbox, start):
    os.makedirs(inbox)
    half = len(paths) // 2
    for chunk in (paths[:half], paths[half:]):
        for p in chunk:
            shutil.copy2(p, os.path.join(inbox, os.path.basename(p)))
        q = start()
        q.awaitTermination()
        assert q.exception() is None


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_stream_mark_found_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    staged = _stage(read_table(spark, d, "attempts"), ["id"], 5, f"{scratch}/staged")
    out, ckpt, inbox = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/inbox"
    _two_rounds(staged, inbox, lambda: J.stream_mark_found(spark, inbox, out, ckpt))
    got = J.current_records_after_marks(spark, table_path(d, "records"), out)
    want = C.mark_found(read_table(spark, d, "records"), read_table(spark, d, "attempts"))
    assert _rows(got, RECORD_COLUMNS) == _rows(want, RECORD_COLUMNS)
    # every accepted attempt is logged exactly once, redelivered copies included
    log = spark.read.parquet(f"{out}/attempt_log")
    assert log.count() == log.select("id").distinct().count()


def test_stream_daily_attempts_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    staged = _stage(read_table(spark, d, "attempts"), ["id"], 5, f"{scratch}/staged")
    out, ckpt, inbox = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/inbox"
    _two_rounds(staged, inbox, lambda: J.stream_daily_attempts(spark, inbox, table_path(d, "records"), out, ckpt))
    got = J.current_daily_attempts(spark, out)
    # batch form: the trailing-year report with a window that starts before all data
    want = R.division_daily_attempts(read_table(spark, d, "attempts"), read_table(spark, d, "records"), "1901-01-01")
    cols = ["division", "day", "attempts", "successful"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_uploads_equals_batch(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    staged = _stage(read_table(spark, d, "upload_rows"), ["source_file", "row_no"], 4, f"{scratch}/staged")
    out, ckpt, inbox = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/inbox"
    _two_rounds(staged, inbox, lambda: J.stream_uploads(
        spark, inbox, table_path(d, "upload_files"), table_path(d, "records"), out, ckpt, "carga.lote", NOW))
    J.finish_uploads(spark, table_path(d, "upload_files"), table_path(d, "records"), out, "carga.lote", NOW)
    got = J.current_uploaded_records(spark, table_path(d, "records"), out)
    want = plans_changes.upload_ingest(spark, d, "carga.lote", NOW)
    cols = [c for c in RECORD_COLUMNS if c != "id"]
    assert _rows(got, cols) == _rows(want, cols)
    rejected = plans_changes.check_domains(spark, d).where("not accepted")
    assert _rows(spark.read.parquet(f"{out}/quarantine"), ["source_file", "reason"]) == _rows(rejected, ["source_file", "reason"])
    n_audit = spark.read.parquet(f"{out}/audit").count()
    assert n_audit == plans_changes.ingest_summary(spark, d).count()


def test_an_upload_in_two_deliveries_is_applied_whole(spark, scratch):
    # Made-up uploads: b.xlsx is split over two deliveries, a.xlsx has no rows.
    headers = ["Codigo Referencia", "Divisao"]
    files = [(f, "x", NOW, "s", headers) for f in ("a.xlsx", "b.xlsx")]
    spark.createDataFrame(files, SCHEMAS["upload_files"]).write.parquet(f"{scratch}/files")
    spark.createDataFrame([], SCHEMAS["records"]).write.parquet(f"{scratch}/records")
    out = f"{scratch}/out"
    for n in (1, 2):
        row = spark.createDataFrame([("b.xlsx", n, [f"N{n}", "DIDOC"])], SCHEMAS["upload_rows"])
        row.write.mode("append").parquet(f"{scratch}/inbox")
        J.stream_uploads(spark, f"{scratch}/inbox", f"{scratch}/files", f"{scratch}/records", out, f"{scratch}/ckpt", "x", NOW).awaitTermination()
        assert J.current_uploaded_records(spark, f"{scratch}/records", out).count() == 0
    for _ in range(2):
        J.finish_uploads(spark, f"{scratch}/files", f"{scratch}/records", out, "x", NOW)
        assert _rows(J.current_uploaded_records(spark, f"{scratch}/records", out), ["code"]) == [("N1",), ("N2",)]
        assert _rows(spark.read.parquet(f"{out}/summary"), ["source_file", "inserted"]) == [("b.xlsx", 2)]
        assert _rows(spark.read.parquet(f"{out}/quarantine"), ["source_file", "reason"]) == [("a.xlsx", "no_valid_row")]


def test_compaction_keeps_the_current_state(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    staged = _stage(read_table(spark, d, "upload_rows"), ["source_file", "row_no"], 2, f"{scratch}/staged")
    out, ckpt, inbox = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/inbox"
    _two_rounds(staged, inbox, lambda: J.stream_uploads(
        spark, inbox, table_path(d, "upload_files"), table_path(d, "records"), out, ckpt, "carga.lote", NOW))
    J.finish_uploads(spark, table_path(d, "upload_files"), table_path(d, "records"), out, "carga.lote", NOW)
    before = _rows(J.current_uploaded_records(spark, table_path(d, "records"), out), RECORD_COLUMNS)
    path = J.compact_uploaded_records(spark, table_path(d, "records"), out, f"{scratch}/records_v2")
    assert _rows(spark.read.parquet(path), RECORD_COLUMNS) == before


def test_compacting_marks_and_counts(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    staged = _stage(read_table(spark, d, "attempts"), ["id"], 3, f"{scratch}/staged")
    out, ckpt, inbox = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/inbox"
    _two_rounds(staged, inbox, lambda: J.stream_mark_found(spark, inbox, out, ckpt))
    path = J.compact_successes(spark, out, f"{scratch}/succ")
    compacted = spark.read.parquet(path)
    assert compacted.count() == compacted.select("record_id").distinct().count()
    marked = C.mark_found(read_table(spark, d, "records"), compacted.withColumn("status", F.lit("ENCONTRADO")))
    want = J.current_records_after_marks(spark, table_path(d, "records"), out)
    assert _rows(marked, RECORD_COLUMNS) == _rows(want, RECORD_COLUMNS)
