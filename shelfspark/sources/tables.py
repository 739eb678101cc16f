"""Typed scans of the catalogue's stored tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading with
an explicit schema avoids footer inference on every file and pins the types the
operators rely on (zone-free timestamps, bigint ids). Column lists passed to
``read_table`` become the scan's ``ReadSchema``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (
    T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECORD_FIELDS = (
    ("id", L), ("collection", S), ("title", S), ("code", S), ("notation", S), ("shelf", S),
    ("registered_on", D), ("located_on", D), ("notes", S), ("division", S), ("located", B),
    ("inserted_by", S), ("inserted_at", TS), ("updated_by", S), ("updated_at", TS),
)

CASE_FILE_FIELDS = (
    ("card_id", L), ("registered_at", TS), ("resp_id", I), ("resp2_id", I), ("year", I),
    ("year_end", I), ("origin_id", I), ("series_id", I), ("title", S), ("surname", S),
    ("first_name", S), ("first_name2", S), ("subject", S), ("case_number", S),
    ("appeal_number", S), ("box", S), ("gal", S), ("parent_code", S), ("ref_id", L),
    ("parent_ref_id", L), ("notes", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "records": _schema(*RECORD_FIELDS),
    "attempts": _schema(
        ("id", L), ("record_id", L), ("status", S), ("note", S), ("created_by", S),
        ("created_at", TS),
    ),
    "upload_files": _schema(
        ("source_file", S), ("uploaded_by", S), ("uploaded_at", TS), ("sheet_name", S),
        ("headers", T.ArrayType(S)),
    ),
    "upload_rows": _schema(("source_file", S), ("row_no", L), ("cells", T.ArrayType(S))),
    "record_edits": _schema(
        ("seq", L), ("form", S), ("submitted_by", S), ("submitted_at", TS), ("record_id", L),
        ("code", S), ("notation", S), ("number", S), ("box", S), ("bundle", S),
        ("collection", S), ("title", S), ("shelf", S), ("registered_on", S),
        ("located_on", S), ("located", S), ("notes", S), ("division", S),
    ),
    "case_files": _schema(*CASE_FILE_FIELDS),
    "users": _schema(("id", L), ("username", S), ("is_admin", I), ("department", S)),
    "page_grants": _schema(("page", S), ("username", S)),
    "division_grants": _schema(("username", S), ("division", S)),
    "grant_audit": _schema(
        ("id", L), ("page", S), ("username", S), ("action", S), ("changed_by", S),
        ("changed_at", TS),
    ),
    "audit_log": _schema(
        ("id", L), ("created_at", TS), ("created_by", S), ("entity_type", S),
        ("entity_id", L), ("action", S), ("details", S),
    ),
    "legacy_codes": _schema(
        ("id", L), ("source_table", S), ("collection", S), ("title", S), ("code", S),
        ("box", S), ("bundle", S), ("notes", S), ("published", S), ("updated_at", TS),
    ),
    "group_grants": _schema(("group_id", L), ("page", S), ("can_view", B)),
    "group_grant_updates": _schema(
        ("seq", L), ("group_id", L), ("page", S), ("can_view", B), ("changed_by", S), ("changed_at", TS),
    ),
}

RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]
CASE_FILE_COLUMNS = [n for n, _ in CASE_FILE_FIELDS]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Typed, optionally projected scan of one stored table."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns is not None else df


class Tables:
    """Lazy accessor: ``Tables(spark, dir).records`` scans ``records.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
