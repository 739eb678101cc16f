"""Writers for the catalogue's tables and logs.

Tables are never rewritten in place: a change writes a new version directory
next to the old one (``<base>/v=<version>``) and fails if that version exists.
Logs (audit, attempts, grant audit) only grow: new rows are appended as new
files, existing files are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..functions.rules import audit_details
from ..operators.common import number_rows


def version_path(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/v={version}"


def write_version(df: DataFrame, base: str, version: str) -> str:
    """Write ``df`` as a new version; refuses to overwrite an existing one."""
    path = version_path(base, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to an append-only log."""
    df.write.mode("append").parquet(path)


def audit_rows(
    events: DataFrame,
    audit_log: DataFrame,
    entity_type: str,
    action: str | Column,
    actor: str | None,
    now: dt.datetime,
    details: dict,
    order: list,
    entity_id: str | None = None,
    actor_col: str | None = None,
) -> DataFrame:
    """One audit row per event: ids continue above the log's maximum in
    ``order``; ``details`` maps JSON keys to columns (NULLs kept)."""
    max_id = audit_log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("m")).scalar()
    payload = audit_details(details)
    numbered = number_rows(events.withColumn("_details", payload), order, name="_n")
    return numbered.select(
        (max_id + F.col("_n")).cast("long").alias("id"),
        ts_lit(now).alias("created_at"),
        (F.col(actor_col) if actor_col else F.lit(actor)).alias("created_by"),
        F.lit(entity_type).alias("entity_type"),
        (F.col(entity_id).cast("long") if entity_id else F.lit(None).cast("long")).alias("entity_id"),
        F.lit(action).alias("action"),
        F.col("_details").alias("details"),
    )
