"""Complete jobs write every output, never over their input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import access
from shelfspark.plans import changes as plans_changes
from shelfspark.plans import jobs
from shelfspark.sources.tables import read_table

NOW = dt.datetime(2026, 6, 30, 12, 0, 0)


def test_upload_job_writes_all_outputs(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    out = jobs.upload(spark, d, scratch, "carga.lote", NOW)
    new = spark.read.parquet(out["records"])
    assert new.count() == plans_changes.upload_ingest(spark, d).count()
    summary = spark.read.parquet(f"{scratch}/ingest_summary")
    audit = spark.read.parquet(f"{scratch}/audit_log")
    assert audit.count() == summary.count()
    assert spark.read.parquet(f"{scratch}/quarantine").where("accepted").count() == 0
    max_id = read_table(spark, d, "audit_log").agg(F.max("id")).first()[0]
    assert audit.agg(F.min("id")).first()[0] > max_id
    with pytest.raises(Exception):
        jobs.upload(spark, d, scratch, "carga.lote", NOW)  # the same version is never overwritten


def test_attempt_job_logs_once_and_audits(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    jobs.record_attempts(spark, d, scratch, NOW)
    log = spark.read.parquet(f"{scratch}/attempt_log")
    audit = spark.read.parquet(f"{scratch}/audit_log")
    assert log.count() == log.select("id").distinct().count() == audit.count()
    assert audit.select("details").first()[0].startswith('{"status":')


def test_grant_job_and_edit_jobs(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.01")
    out = jobs.grant_commands(spark, d, scratch, "acervo.admin", NOW)
    pg = spark.read.parquet(out["page_grants"])
    assert pg.count() == pg.distinct().count()
    assert spark.read.parquet(f"{scratch}/grant_audit").count() > 0
    e = jobs.edit_by_id(spark, d, f"{scratch}/e", NOW)
    assert spark.read.parquet(e["records"]).count() == read_table(spark, d, "records").count()
    m = jobs.manual_entries(spark, d, f"{scratch}/m", NOW)
    assert spark.read.parquet(m["records"]).count() >= read_table(spark, d, "records").count()
    assert spark.read.parquet(f"{scratch}/m/audit_log").count() > 0


def test_grant_jobs_write_table_and_audit(spark, data_root, scratch):
    from shelfspark.operators import access as A
    from shelfspark.plans import access as plans_access

    d = os.path.join(data_root, "sf0.01")
    pg = read_table(spark, d, "page_grants")
    users = read_table(spark, d, "users")
    adds = users.where(F.col("department") == "Protocolo").select(F.lit("search").alias("page"), "username")
    result = A.grant_if_absent(pg, adds)
    out = jobs.page_grant_job(spark, d, f"{scratch}/a", result, "acervo.admin", NOW)
    new = spark.read.parquet(out["page_grants"])
    added = result.where("added").count()
    assert new.count() == pg.distinct().count() + added
    assert spark.read.parquet(f"{scratch}/a/grant_audit").where("action = 'CONCEDIDO'").count() == added
    bulk = plans_access.bulk_division_change(spark, d)
    out = jobs.division_grant_job(spark, d, f"{scratch}/b", bulk, "acervo.admin", NOW)
    audit = spark.read.parquet(f"{scratch}/b/grant_audit")
    assert audit.count() == bulk.where("changed").count()
    assert audit.where(~F.col("page").startswith("DIVISAO:")).count() == 0


def test_upload_from_workbooks_equals_table_upload(spark, data_root, scratch):
    from shelfspark.operators.ingest import distinct_upload_rows
    from shelfspark.sources import workbooks as W

    d = os.path.join(data_root, "odd")
    files = read_table(spark, d, "upload_files", ["source_file", "sheet_name", "headers"])
    rows = distinct_upload_rows(read_table(spark, d, "upload_rows"))
    staged = files.join(rows, "source_file", "left").select(
        F.col("source_file").alias("file"), "sheet_name", "row_no", "headers", "cells")
    W.write_sheet_rows(staged, f"{scratch}/books").collect()
    out = jobs.upload_workbooks(spark, f"{scratch}/books", d, f"{scratch}/run", "carga.lote", NOW)
    got = spark.read.parquet(out["records"])
    want = plans_changes.upload_ingest(spark, d, "carga.lote", NOW)
    cols = [c for c in want.columns if c != "id"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)
    q = spark.read.parquet(f"{scratch}/run/quarantine")
    want_q = spark.createDataFrame(
        [(r.source_file, r.accepted, r.reason) for r in plans_changes.check_domains(spark, d).collect() if not r.accepted],
        "source_file string, accepted boolean, reason string")
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, want_q.collect()))


def test_page_grants_reach_the_system_log_and_legacy_rows_the_catalogue(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    jobs.grant_commands(spark, d, scratch, "acervo.admin", NOW)
    outcomes = access.audit_grant_commands(spark, d)
    # The grant log has every valid command, the system log the pages that changed.
    assert spark.read.parquet(f"{scratch}/grant_audit").count() == outcomes.where("outcome != 'rejected'").count()
    pages = access.apply_grant_commands(spark, d).where("kind = 'page'").withColumnRenamed("target", "page")
    logged = spark.read.parquet(f"{scratch}/audit_log").where("entity_type = 'PERMISSAO'")
    same = F.when(F.col("action") == "CONCEDIDO", "CONCEDER_PERMISSAO").otherwise("REMOVER_PERMISSAO")
    details = F.to_json(F.struct("page", "username"), {"ignoreNullFields": "false"})
    assert sorted(map(tuple, logged.select("action", "details").collect())) == sorted(map(tuple, pages.select(same, details).collect()))
    out = jobs.migrate_legacy(spark, d, scratch, "acervo.admin", NOW)
    records, moved = spark.read.parquet(out["records"]), spark.read.parquet(out["legacy_outcomes"]).where("outcome = 'migrated'")
    assert records.count() == records.select("id").distinct().count() == read_table(spark, d, "records").count() + moved.count()
    assert moved.join(records, "code", "left_anti").count() == 0
    spellings = spark.read.parquet(jobs.merge_spellings(spark, d, scratch, NOW)["spellings"])
    assert spellings.where("upper(trim(stored)) != upper(keep)").count() == 0
