"""Preparing a corpus of documents for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a DataFrame; ``run`` writes every stage's
result to the session's shared folder before the next one reads it. All stages
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import language, line_dedup, mixing, near_copies, packing, set_join
from shelfspark.operators.common import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: those whose texts contain letters, whether or not any has a label."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predict(F.col("text"), model)["lang"] != language.UNKNOWN)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go."""
    left = line_dedup.drop_repeated_passages(docs).where("removed_runs is null or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without an id are judged too, and stay if their group has none with
    one. Different texts under one id are documents of their own; repeated rows stay once.
    """
    return near_copies.first_of_each_group(docs, set_join.group_similar(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, each as often as the mix begins it."""
    parts, _ = mixing.mix(docs)
    times = parts.where("first = 0").groupBy("doc_id", "version").agg(F.count("*").cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("own"))
    rows = rows.join(times, (F.col("own") == F.col("version")) & F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, one row per piece of a document with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, from the table of documents."""
    return reduce(lambda docs, stage: materialize(stage[1](spark, docs, sf_dir)), STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
