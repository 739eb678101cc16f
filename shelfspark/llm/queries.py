"""The operators of this subpackage applied to whole tables.

Each function takes a session and the folder of the tables, one Parquet data
set each, and returns a row for every document (or piece, or result).
"""

from __future__ import annotations

import os
import secrets
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.common import checkpoint_dir
from . import centroids, fingerprints, language, line_dedup, minhash, mixing, neighbours, packing, pseudonyms, secret_scan, set_join, term_scan, token_files


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def compare_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edit replaces the text's last half by the beginning of the next document
    (by descending id), and the next document itself is compared as well.
    """
    docs = _read(spark, tables_dir, "documents")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digests", fingerprints.digests(F.col("text")))
    docs = fingerprints.with_next(docs, ["text", "digests"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "digests", F.col("next.digests").alias("next"))
    docs = docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "digests", "next",
                       fingerprints.digests(F.col("edited")).alias("edited"))
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(F.col("digests")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("digests"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("digests"), F.col("next")).alias("near_next"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector; components in 256ths."""
    vectors = _read(spark, tables_dir, "embeddings").where(neighbours.usable(F.col("embedding")))
    weights = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = vectors.select("vec_id", weights.alias("weights"))
    return neighbours.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, "vec_id", "weights")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    pieces = packing.pack(_read(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that learned from three quarters of the labels."""
    docs = _read(spark, tables_dir, "documents")
    model = language.train(docs.where(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def token_data_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a memory-mapped token data set and read it back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid4().hex}"
    token_files.write_token_files(_read(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of over 50 words that occur earlier in the corpus."""
    return line_dedup.drop_repeated_passages(_read(spark, tables_dir, "documents")).select("doc_id", "text", "removed_runs")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return set_join.near_duplicates(_read(spark, tables_dir, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    parts, docs = mixing.mix(_read(spark, tables_dir, "documents"))
    taken = parts.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("own")).agg(F.sum("words").alias("taken"))
    return docs.join(taken, (F.col("version") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by form, and where they are."""
    found = secret_scan.find_secrets(_read(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, secret_scan.KINDS))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    certain = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(said(certain), 256).alias("base_sha256"), said(F.col("secrets")).alias("spans"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms for personal data. Without ``key``, values are linked within this run only."""
    found = pseudonyms.pseudonymize(F.col("text"), key or secrets.token_bytes(32))
    return _read(spark, tables_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.text", "found.spans")


def vector_clusters(spark: SparkSession, tables_dir: str, k: int = 8, rounds: int = 10, length: int = 64) -> DataFrame:
    """Every vector of ``length`` components in one of ``k`` clusters; components in 1024ths.

    The first centroids are the vectors whose ids have the smallest hashes.
    """
    vectors = _read(spark, tables_dir, "embeddings").where(neighbours.usable(F.col("embedding")) & (F.size("embedding") == length))
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vector"))
    lot = F.sha2(F.concat(F.lit("3:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    seeds = [r.vector for r in vectors.orderBy(lot, "vector").limit(k).collect()]
    found = centroids.cluster(vectors, seeds, rounds, "vec_id", "vector")
    # One row for each cluster, so the joined table is small.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    sums = sums.select("cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
                       F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.drop("centroid").join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item's terms."""
    return term_scan.rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), 10)


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles, and which of each to keep."""
    found = minhash.near_duplicates(_read(spark, tables_dir, "documents"), words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
