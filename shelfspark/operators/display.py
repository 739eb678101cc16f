"""Display forms: Brazilian dates and counts, attempt badges, header slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import format_date_br, format_datetime_br
from ..functions.rules import FOUND, NOT_FOUND
from ..functions.text import compose_notation, shorten, slugify

# Badge texts of the three attempt statuses.
STATUS_LABELS = {FOUND: "Encontrado", NOT_FOUND: "Não encontrado"}
SEARCHING_LABEL = "Procurando"


def format_record_dates(records: DataFrame) -> DataFrame:
    return records.select(
        "id",
        format_date_br("registered_on").alias("registered_br"),
        format_date_br("located_on").alias("located_br"),
        format_datetime_br("inserted_at").alias("inserted_br"),
        format_datetime_br("updated_at").alias("updated_br"),
    )


def attempt_labels(attempts: DataFrame, width: int = 80) -> DataFrame:
    """Badge text per attempt (unknown statuses read as searching) and its note
    cut to ``width`` characters."""
    label = (
        F.when(F.col("status") == FOUND, STATUS_LABELS[FOUND])
        .when(F.col("status") == NOT_FOUND, STATUS_LABELS[NOT_FOUND])
        .otherwise(SEARCHING_LABEL)
    )
    return attempts.select("id", "status", "note").distinct().select("id", label.alias("label"), shorten("note", width).alias("summary"))


def compose_notations(edits: DataFrame) -> DataFrame:
    return edits.select("seq", compose_notation("number", "box", "bundle").alias("composed"))


def slugify_headers(upload_files: DataFrame) -> DataFrame:
    heads = upload_files.select("source_file", F.posexplode("headers").alias("_p", "header"))
    return heads.select("source_file", (F.col("_p") + 1).cast("int").alias("pos"), "header", slugify("header").alias("slug"))
