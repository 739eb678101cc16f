"""Fingerprints that tell how much two versions of a document differ.

An invertible Bloom lookup table: the digest of every paragraph is added to one
cell in each of three rows of cells. Subtracting two tables leaves the digests
that only one version has. A cell with a single digest gives it away; taking
that digest out of its other cells frees more of them, until the table is empty
and the difference known. When that gets stuck, the digests are dealt out to
twice as many tables and the comparison is tried again.

Only DataFrame operations are used, and everything happens inside a document's row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import materialize

# Cells in each of a table's three rows; together they hold about 36 differences. A long has a bit for each.
_CELLS = 16
_EXPECTED, _ROUNDS, _RETRIES = 24, 12, 6
# Characters above which a line is cut into sentences.
_LONG = 400


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digests(text: Column) -> Column:
    """The different paragraphs of a text, hashed: lines that aren't blank, long ones by sentence.

    So an edit inside a long paragraph leaves its other sentences as they were."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    cut = F.transform(lines, lambda x: F.when(F.length(x) > _LONG, F.split(x, r"(?<=[.!?]) ", -1)).otherwise(F.array(x)))
    return F.array_distinct(F.transform(F.filter(F.flatten(cut), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))


def _entry(key: Column, sign: Column) -> Column:
    """A digest to add to a table (sign 1) or take out (-1), with its check sum and a bit for each of its cells."""
    place = lambda row: (F.shiftrightunsigned(key, 20 * row).bitwiseAND(F.lit(_CELLS - 1)) + row * _CELLS).cast("int")
    bit = lambda row: F.call_function("shiftleft", F.lit(1).cast("long"), place(row))
    cells = bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2))
    return F.struct(key.alias("key"), F.xxhash64(key).alias("check"), cells.alias("cells"), sign.alias("sign"))


def _entries(keys: Column, sign: int) -> Column:
    return F.transform(keys, lambda k: _entry(k, F.lit(sign)))


def _add(table: Column, entries: Column) -> Column:
    """A table after some entries: cells of count, combined keys and combined check sums, one row after another."""
    add = lambda c, e: F.struct((c["n"] + e["sign"]).alias("n"), c["keys"].bitwiseXOR(e["key"]).alias("keys"),
                                c["checks"].bitwiseXOR(e["check"]).alias("checks"))
    return _let(entries, lambda es: F.transform(table, lambda c, i: F.aggregate(F.filter(es, lambda e: F.getbit(e["cells"], i) == 1), c, add)))


def _empty() -> Column:
    none = F.lit(0).cast("long")
    return F.array_repeat(F.struct(F.lit(0).alias("n"), none.alias("keys"), none.alias("checks")), 3 * _CELLS)


def _peel(cells: Column) -> Column:
    """How many digests a difference of tables holds, or null if it doesn't come apart."""
    single = lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == F.xxhash64(c["keys"]))
    # A digest can be alone in several cells.
    lone = lambda cs: F.array_distinct(F.transform(F.filter(cs, single), lambda c: F.struct(c["keys"].alias("key"), (-c["n"]).alias("sign"))))
    state = lambda cs, n: F.struct(cs.alias("cells"), n.alias("n"), lone(cs).alias("lone"))
    taken = lambda s: _add(s["cells"], F.transform(s["lone"], lambda e: _entry(e["key"], e["sign"])))
    step = lambda s, _: F.when(F.size(s["lone"]) > 0, _let(taken(s), lambda cs: state(cs, s["n"] + F.size(s["lone"])))).otherwise(s)
    done = lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["keys"] != 0)), s["n"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), _let(cells, lambda cs: state(cs, F.lit(0))), step, done)


def _halve(parts: Column, level: Column) -> Column:
    """Deal each part's entries out to two, by a bit of their digests that no cell depends on."""
    half = lambda part, bit: F.filter(part, lambda e: F.getbit(e["key"], 63 - level) == bit)
    return F.flatten(F.transform(parts, lambda part: F.array(half(part, 0), half(part, 1))))


def differences(a: Column, b: Column) -> Column:
    """How many digests only one of two texts has; given as ``digests``."""
    # Enough tables for texts without a common paragraph, then twice as many for those that get stuck.
    levels = F.greatest(F.ceil(F.log2((F.size(a) + F.size(b) + 1) / _EXPECTED)), F.lit(0)).cast("int")
    numbers = F.transform(F.array_repeat(F.lit(0), levels), lambda _, i: i)
    parts = F.aggregate(numbers, F.array(F.concat(_entries(a, 1), _entries(b, -1))), _halve)
    state = lambda parts, n, level: F.struct(parts.alias("parts"), n.cast("int").alias("n"), level.alias("level"))
    counted = lambda parts: F.transform(parts, lambda p: F.struct(p.alias("part"), _peel(_add(_empty(), p)).alias("n")))
    total = lambda tried: F.aggregate(tried, F.lit(0), lambda n, t: n + F.coalesce(t["n"], F.lit(0)))
    stuck = lambda tried: F.transform(F.filter(tried, lambda t: t["n"].isNull()), lambda t: t["part"])
    step = lambda s, _: F.when(F.size(s["parts"]) > 0, _let(counted(s["parts"]), lambda tried: state(
        _halve(stuck(tried), s["level"]), s["n"] + total(tried), s["level"] + 1))).otherwise(s)
    own = lambda part, sign: F.transform(F.filter(part, lambda e: e["sign"] == sign), lambda e: e["key"])
    apart = lambda part: F.size(F.array_except(own(part, 1), own(part, -1))) + F.size(F.array_except(own(part, -1), own(part, 1)))
    rest = lambda s: s["n"] + F.aggregate(s["parts"], F.lit(0), lambda n, part: n + apart(part))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_RETRIES)), state(parts, F.lit(0), levels), step, rest)


def likeness(a: Column, b: Column) -> Column:
    """Share of the two texts' paragraphs that both have, from 0 to 1; given as ``digests``."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(_let(differences(a, b), lambda apart: (both - apart) / (both + apart)))


def fingerprint(keys: Column) -> Column:
    """A text's table as a string: for each cell in use its place, count and combined keys."""
    cells = F.transform(_add(_empty(), _entries(keys, 1)), lambda c, i: F.when(c["n"] > 0, F.concat_ws(":", i, c["n"], F.hex(c["keys"]))))
    return F.array_join(cells, ",")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the next row by descending id; the first follows the last.

    Ids are dealt into ranges that are ordered by themselves. The first row of
    each range also goes, as a guest, to the end of the range before it.
    """
    low, high, n = docs.agg(F.min(id_col), F.max(id_col), F.count("*")).first()
    ranges = max(1, min(20_000, n // 1000))
    width = (((high or 0) - (low or 0)) // ranges) + 1
    at = F.coalesce(F.floor((F.col(id_col) - F.lit(low or 0)) / F.lit(width)), F.lit(-1)).cast("int")
    by_range = Window.partitionBy(F.lit(0)).orderBy("range")
    # At most one row per range, so 20,001 rows.
    heads = docs.groupBy(at.alias("range")).agg(F.max(id_col).alias("head"))
    lowest = F.min("range").over(Window.partitionBy(F.lit(0)))
    heads = materialize(heads.select("head", F.coalesce(F.lead("range").over(by_range), lowest).alias("guest_of")))
    rows = docs.select(F.struct("*").alias("doc"), at.alias("range"), F.col(id_col).alias("place"))
    rows = rows.join(F.broadcast(heads), F.col("place").eqNullSafe(F.col("head")), "left")
    homes = F.array(F.struct(F.col("range").alias("at"), F.lit(0).alias("guest")), F.struct(F.col("guest_of").alias("at"), F.lit(1).alias("guest")))
    rows = rows.select("doc", "place", F.explode(homes).alias("home")).select("doc", "place", "home.*").where("at is not null")
    order = Window.partitionBy("at").orderBy("guest", F.desc_nulls_last("place"))
    rows = rows.withColumn("next", F.lead(F.struct(*[F.col(f"doc.`{c}`").alias(c) for c in columns])).over(order))
    return rows.where("guest = 0").select("doc.*", "next")
