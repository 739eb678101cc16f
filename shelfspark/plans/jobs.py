"""Complete change jobs: compute the change, then write every output.

Each job reads a folder of tables and writes under ``out_dir``: new versions
of the tables it changes (never over its input), rows appended to the logs,
and the rejected input with its reason. ``version`` names the new table
versions (for example the run's date and time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..functions.rules import accepted_status
from ..functions.text import strip
from ..operators import access as A
from ..operators import changes as C
from ..operators import ingest as I
from ..operators import reports as R
from ..operators.common import materialize, number_rows
from ..sources import sinks
from ..sources.tables import read_table


def record_attempts(spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime) -> dict:
    """Validate the attempt feed: accepted attempts are appended to the attempt
    log and audited as REGISTRAR_TENTATIVA, rejected ones are written apart,
    and the catalogue's located flag is updated from the successes."""
    attempts = read_table(spark, tables_dir, "attempts").dropDuplicates(["id"])
    st = accepted_status("status")
    checked = attempts.select(
        "id", "record_id", st.alias("status"), F.coalesce(strip("note"), F.lit("")).alias("note"),
        "created_by", "created_at", F.col("status").alias("raw_status"),
    )
    accepted = checked.where(F.col("status").isNotNull()).drop("raw_status")
    # Write-once outputs first: a repeated run stops here, before any append.
    checked.where(F.col("status").isNull()).write.mode("errorifexists").parquet(f"{out_dir}/rejected_attempts")
    records = C.mark_found(read_table(spark, tables_dir, "records"), accepted)
    path = sinks.write_version(records, f"{out_dir}/records", f"{now:%Y%m%d%H%M%S}")
    sinks.append_log(accepted, f"{out_dir}/attempt_log")
    audit = sinks.audit_rows(
        accepted, read_table(spark, tables_dir, "audit_log", ["id"]), "TENTATIVA", "REGISTRAR_TENTATIVA",
        None, now, {"status": "status", "observacao": "note"}, [F.asc("id")], entity_id="record_id",
        actor_col="created_by",
    )
    sinks.append_log(audit, f"{out_dir}/audit_log")
    return {"records": path}


def upload(spark: SparkSession, tables_dir: str, out_dir: str, actor: str, now: dt.datetime) -> dict:
    """Load the uploads: rejected files are quarantined with their reason, the
    per-file summary is written, one UPLOAD_PLANILHA audit row per accepted
    file is appended, and the new catalogue is written as a new version."""
    files, rows = read_table(spark, tables_dir, "upload_files"), read_table(spark, tables_dir, "upload_rows")
    records = read_table(spark, tables_dir, "records")
    batch = I.prepare_upload(files, rows)
    assigned = I.assign_codes(records, batch.valid, files)
    outcomes = I.upsert_records(batch.valid, assigned)
    summary = I.ingest_summary(batch.checked, batch.clean, outcomes)
    batch.checked.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    summary.write.mode("errorifexists").parquet(f"{out_dir}/ingest_summary")
    audit = I.upload_audit_events(summary, read_table(spark, tables_dir, "audit_log", ["id"]), actor, now)
    path = sinks.write_version(I.apply_upload(records, assigned, actor, now), f"{out_dir}/records", f"{now:%Y%m%d%H%M%S}")
    sinks.append_log(audit, f"{out_dir}/audit_log")
    return {"records": path}


def upload_workbooks(
    spark: SparkSession, workbooks_dir: str, tables_dir: str, out_dir: str, actor: str, now: dt.datetime
) -> dict:
    """The upload job fed straight from a folder of spreadsheet workbooks: the
    first sheet of each file is read in its own task, split into the upload
    register and rows, and run through the same pipeline as ``upload``."""
    from ..sources import workbooks as W

    _, rows = W.upload_tables(W.read_workbooks(spark, workbooks_dir))
    # The register comes from the header rows, so a file without data rows is
    # still checked (and quarantined as having no valid row).
    files = W.read_workbook_headers(spark, workbooks_dir).select("source_file", "headers")
    records = read_table(spark, tables_dir, "records")
    batch = I.prepare_upload(files, rows)
    assigned = I.assign_codes(records, batch.valid, files)
    summary = I.ingest_summary(batch.checked, batch.clean, I.upsert_records(batch.valid, assigned))
    batch.checked.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    summary.write.mode("errorifexists").parquet(f"{out_dir}/ingest_summary")
    audit = I.upload_audit_events(summary, read_table(spark, tables_dir, "audit_log", ["id"]), actor, now)
    path = sinks.write_version(I.apply_upload(records, assigned, actor, now), f"{out_dir}/records", f"{now:%Y%m%d%H%M%S}")
    sinks.append_log(audit, f"{out_dir}/audit_log")
    return {"records": path}


def edit_by_id(spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime) -> dict:
    """Apply edits by id: rejected edits are written with their reason and
    each accepted edit is audited as EDITAR_REGISTRO."""
    records = read_table(spark, tables_dir, "records")
    edits = read_table(spark, tables_dir, "record_edits").where(F.col("form") == "edit_by_id")
    new, rejected = C.update_by_id(records, edits, now)
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected_edits")
    ok = C.validate_id_edits(records, edits).where(F.col("reason").isNull())
    audit = sinks.audit_rows(
        ok.select("seq", "record_id", "submitted_by", F.col("_division").alias("division"),
                  F.col("_code").alias("code"), F.coalesce(F.col("located") == "true", F.lit(False)).alias("located"),
                  C.located_date(now).alias("located_on")),
        read_table(spark, tables_dir, "audit_log", ["id"]), "REGISTRO", "EDITAR_REGISTRO", None, now,
        {"divisao": "division", "codigo_referencia": "code", "localizado": "located", "data_localizacao": "located_on"},
        [F.asc("seq")], entity_id="record_id", actor_col="submitted_by",
    )
    path = sinks.write_version(new, f"{out_dir}/records", f"{now:%Y%m%d%H%M%S}")
    sinks.append_log(audit, f"{out_dir}/audit_log")
    return {"records": path}


def manual_entries(spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime) -> dict:
    """Apply manual entries and audit each applied one as INSERIR_OU_ATUALIZAR_MANUAL."""
    records = read_table(spark, tables_dir, "records")
    entries = read_table(spark, tables_dir, "record_edits").where(F.col("form") == "manual_entry")
    new = I.upsert_entries(records, entries, now)
    vals = I.entry_values(I.validate_entries(entries).where(F.col("outcome") == "valid"))
    audit = sinks.audit_rows(
        vals.withColumn("origem", F.lit("manual")), read_table(spark, tables_dir, "audit_log", ["id"]),
        "REGISTRO", "INSERIR_OU_ATUALIZAR_MANUAL", None, now,
        {"codigo_referencia": "code", "notacao": "notation", "divisao": "division", "localizado": "located",
         "origem": "origem"},
        [F.asc("seq")], actor_col="submitted_by",
    )
    path = sinks.write_version(new, f"{out_dir}/records", f"{now:%Y%m%d%H%M%S}")
    sinks.append_log(audit, f"{out_dir}/audit_log")
    return {"records": path}


def _log_grants(spark: SparkSession, tables_dir: str, out_dir: str, changes: DataFrame, actor: str, now: dt.datetime, order: str,
                entries: DataFrame | None = None) -> None:
    """Append real changes of page grants to the system audit log, and ``entries`` (all changes, if none are given) to the grant log."""
    log = read_table(spark, tables_dir, "grant_audit", ["id"])
    sinks.append_log(A.append_grant_audit(log, changes if entries is None else entries, actor, now, order_col=order), f"{out_dir}/grant_audit")
    action = F.when(F.col("action") == A.GRANTED, "CONCEDER_PERMISSAO").otherwise("REMOVER_PERMISSAO")
    audit = sinks.audit_rows(
        changes.where("kind = 'page'"), read_table(spark, tables_dir, "audit_log", ["id"]), "PERMISSAO", action, actor, now,
        {"page": "target", "username": "username"}, [F.asc(order)],
    )
    sinks.append_log(audit, f"{out_dir}/audit_log")


def grant_commands(spark: SparkSession, tables_dir: str, out_dir: str, actor: str, now: dt.datetime) -> dict:
    """Apply the grant log's commands: new page and division grant tables,
    rejected commands, an entry in the grant log for every valid command, and audit
    rows for every page grant that changed."""
    log = read_table(spark, tables_dir, "grant_audit")
    changes, new, rejected = A.apply_grant_commands(
        log, read_table(spark, tables_dir, "page_grants"), read_table(spark, tables_dir, "division_grants")
    )
    version = f"{now:%Y%m%d%H%M%S}"
    pages = new.where(F.col("kind") == "page").select(F.col("target").alias("page"), "username")
    divisions = new.where(F.col("kind") == "division").select("username", F.col("target").alias("division"))
    out = {
        "page_grants": sinks.write_version(pages, f"{out_dir}/page_grants", version),
        "division_grants": sinks.write_version(divisions, f"{out_dir}/division_grants", version),
    }
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected_commands")
    valid = A.grant_commands(log).join(rejected.select("id"), "id", "left_anti")
    entries = valid.withColumn("action", F.when(F.col("grant"), A.GRANTED).otherwise(A.REMOVED))
    _log_grants(spark, tables_dir, out_dir, changes, actor, now, "id", entries)
    return out


def _grant_states(result):
    """Normalize a grant operator's result to (kind-free) pairs with a state:
    'kept', 'added', 'removed' or 'absent'."""
    cols = result.columns
    if "state" in cols:
        return result
    flag = "added" if "added" in cols else "changed"
    return result.withColumn("state", F.when(F.col(flag), "added").otherwise("kept")).drop(flag)


def page_grant_job(spark: SparkSession, tables_dir: str, out_dir: str, result, actor: str, now: dt.datetime) -> dict:
    """Write the outcome of ``grant_if_absent``, ``revoke_grants`` or
    ``reconcile_grants``: the new page-grant table as a new version and one
    grant-audit row per added (CONCEDIDO) or removed (REMOVIDO) pair."""
    states = _grant_states(result).persist()
    new = states.where(F.col("state").isin("kept", "added")).select("page", "username")
    changes = states.where(F.col("state").isin("added", "removed")).select(
        F.lit("page").alias("kind"), "username", F.col("page").alias("target"),
        F.when(F.col("state") == "added", A.GRANTED).otherwise(A.REMOVED).alias("action"),
        F.concat_ws("\u0000", "page", "username").alias("_order"),
    )
    path = sinks.write_version(new, f"{out_dir}/page_grants", f"{now:%Y%m%d%H%M%S}")
    _log_grants(spark, tables_dir, out_dir, changes, actor, now, "_order")
    states.unpersist()
    return {"page_grants": path}


def division_grant_job(
    spark: SparkSession, tables_dir: str, out_dir: str, result, actor: str, now: dt.datetime, grant: bool = True
) -> dict:
    """Write the outcome of ``bulk_division_change``: the new division-grant
    table and one grant-audit row ('DIVISAO:' target) per changed pair. For a
    grant the changed pairs are new and stay; for a revocation they go."""
    new = result if grant else result.where(~F.col("changed"))
    changes = result.where(F.col("changed")).select(
        F.lit("division").alias("kind"), "username", F.col("division").alias("target"),
        F.lit(A.GRANTED if grant else A.REMOVED).alias("action"),
        F.concat_ws("\u0000", "username", "division").alias("_order"),
    )
    path = sinks.write_version(new.select("username", "division"), f"{out_dir}/division_grants", f"{now:%Y%m%d%H%M%S}")
    _log_grants(spark, tables_dir, out_dir, changes, actor, now, "_order")
    return {"division_grants": path}


def migrate_legacy(spark: SparkSession, tables_dir: str, out_dir: str, actor: str, now: dt.datetime) -> dict:
    """Move the legacy code tables into the catalogue: a new version of it with the
    migrated rows, and what became of every legacy row."""
    legacy, records = read_table(spark, tables_dir, "legacy_codes"), read_table(spark, tables_dir, "records")
    outcomes = materialize(C.migrate_legacy_codes(legacy, records))
    moved = outcomes.where("outcome = 'migrated'").drop("record_id").join(legacy.select("id", "collection", "title", "notes"), "id")
    top = records.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    fresh = number_rows(moved, [F.asc("id")], name="_n").select(
        (top + F.col("_n")).alias("id"), "code", "notation", "division", "collection", "title", "notes",
        F.lit(actor).alias("inserted_by"), ts_lit(now).alias("inserted_at"),
    )
    version = f"{now:%Y%m%d%H%M%S}"
    new = records.unionByName(fresh, allowMissingColumns=True)
    return {
        "records": sinks.write_version(new, f"{out_dir}/records", version),
        "legacy_outcomes": sinks.write_version(outcomes, f"{out_dir}/legacy_outcomes", version),
    }


def merge_spellings(spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime) -> dict:
    """Write which spelling to keep for every stored division and notation."""
    records = read_table(spark, tables_dir, "records", ["division", "notation", "notes"])
    return {"spellings": sinks.write_version(R.spelling_map(records), f"{out_dir}/spellings", f"{now:%Y%m%d%H%M%S}")}


def merge_double_entries(spark: SparkSession, tables_dir: str, out_dir: str, now: dt.datetime) -> dict:
    """Merge records whose codes differ only by case and outer spaces: a new version of
    the catalogue, all attempts under the ids that stay, and which id replaces each removed one."""
    records, attempts = read_table(spark, tables_dir, "records"), read_table(spark, tables_dir, "attempts")
    replaced = materialize(C.replaced_doubles(records))
    version = f"{now:%Y%m%d%H%M%S}"
    return {
        "removed_records": sinks.write_version(replaced.where("id != kept_id"), f"{out_dir}/removed_records", version),
        "attempts": sinks.write_version(C.under_kept_ids(attempts, replaced), f"{out_dir}/attempts", version),
        "records": sinks.write_version(C.merge_doubles(records, replaced), f"{out_dir}/records", version),
    }
