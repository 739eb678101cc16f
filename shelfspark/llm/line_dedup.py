"""Removing passages that repeat earlier text, line by line.

Winnowing over line hashes: from every window of lines that together hold more
than so many words, the smallest hash is taken as fingerprint. Windows are the
shortest ones from every line down and from every line up, so each line of a
repeated passage of that length, its last ones too, lies in a window that repeats
whole. Its fingerprint repeats as well, and windows whose fingerprint occurs once
need no further look. The positions of the others are joined on the whole
window's digest; every window but the earliest is a repeat, and repeats that
touch are joined to whole runs, which are deleted.

Only DataFrame operations are used, and only hashes and positions are shuffled
until the runs are taken out of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..operators.common import materialize

# A document: its id and its text's hash, so that rows with one id and different texts differ.
_DOC = ("id", "version")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_runs(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """Runs of lines that occur earlier: ``id``, ``version`` and ``runs``, an array of first and last line.

    Earlier means in a document with a smaller id (null first), or further up.
    """
    lines = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(_lines(F.col(text_col))).alias("line", "content"))
    words = F.regexp_count("content", F.lit(r"\S+"))
    lines = lines.select(*_DOC, "line", F.xxhash64("content").alias("hash"), F.xxhash64("content", F.lit("2")).alias("hash2"), words.alias("words"))
    # Rows that repeat a document count once.
    lines = lines.where("words > 0").repartition(*_DOC).dropDuplicates([*_DOC, "line"])

    whole = Window.partitionBy(*_DOC)
    lines = lines.withColumn("after", F.sum("words").over(whole.orderBy("line"))).withColumn("before", F.col("after") - F.col("words"))

    def described(window: WindowSpec) -> Column:
        return F.struct(
            F.min("line").over(window).alias("first"), F.max("line").over(window).alias("last"), F.sum("words").over(window).alias("words"),
            F.min(F.struct("hash", "line")).over(window).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(window)).alias("digest"),
            F.xxhash64(F.collect_list("hash2").over(window)).alias("digest2"))

    down = described(whole.orderBy("before").rangeBetween(0, min_words))
    up = described(whole.orderBy("after").rangeBetween(-min_words, 0))
    both = lines.select(*_DOC, "words", down.alias("down"), up.alias("up"))
    # A window up that is over the limit only with its last line is also one down.
    new = F.when(F.col("up.words") - F.col("words") > min_words, F.col("up"))
    windows = both.select(*_DOC, F.explode(F.array("down", new)).alias("window")).where(F.col("window.words") > min_words)
    windows = materialize(windows.select(
        *_DOC, "window.first", "window.last", F.col("window.mark.hash").alias("mark"), F.col("window.mark.line").alias("mark_line"),
        "window.digest", "window.digest2"))

    place = F.struct(*_DOC, "mark_line")
    marks = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("mark")
    some = windows.join(marks, "mark", "left_semi")
    earliest = some.groupBy("digest", "digest2").agg(F.min(F.struct(*_DOC, "first", "last")).alias("earliest"), F.count("*").alias("times"))
    # Stored, so that the join below is one that adaptive execution splits at a very common passage.
    earliest = materialize(earliest.where("times > 1").drop("times"))
    # In its own document, a passage repeats the earliest one only from behind it.
    own = F.struct(*[F.col("earliest")[c] for c in _DOC])
    later = (F.struct(*_DOC) > own) | ((F.struct(*_DOC) == own) & (F.col("first") > F.col("earliest.last")))
    repeats = some.join(earliest, ["digest", "digest2"]).where(later)

    above = whole.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce((F.col("first") > F.max("last").over(above) + 1).cast("int"), F.lit(1))
    runs = repeats.withColumn("starts", starts).withColumn("run", F.sum("starts").over(whole.orderBy("first")))
    runs = runs.groupBy(*_DOC, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def drop_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without passages of more than ``min_words`` words that occur earlier.

    A passage is a run of whole lines. The text's first occurrence stays, and
    ``removed_runs`` tells which lines went: null if none. A document whose whole
    text occurs earlier is left with an empty text. Null and empty texts stay as
    they are, and so do all other columns; equal rows are treated alike. Of
    equal lines in a row, only those behind a first passage of that length go.
    """
    found = repeated_runs(docs, min_words, id_col, text_col)
    rows = docs.select(F.struct("*").alias("doc"))
    doc_id, text = F.col(f"doc.`{id_col}`"), F.col(f"doc.`{text_col}`")
    rows = rows.withColumn("doc_version", F.xxhash64(text)).join(
        found, doc_id.eqNullSafe(F.col("id")) & (F.col("doc_version") == F.col("version")), "left")
    gone = lambda i: F.exists("runs", lambda r: (i >= r["first"]) & (i <= r["last"]))
    left = F.array_join(F.filter(_lines(text), lambda _, i: ~gone(i)), "\n")
    rows = rows.select("doc", "runs", F.when(F.col("runs").isNull(), text).otherwise(left).alias("left"))
    kept = [F.col("left").alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "removed_runs"]
    return rows.select(*kept, F.col("runs").alias("removed_runs"))
