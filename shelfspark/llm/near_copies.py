"""Groups of similar texts: what the ways of finding near duplicates share.

A text's set is its distinct runs of words, as 64-bit hashes. A method names the
lists that a set belongs to, so that similar sets meet in one, and gives each set a
small sketch by which most unlike pairs are told apart. This module
compares the candidates exactly and groups them.

Candidates in one list are not all paired. Equal sets count as one; every set is
compared with its list's most central one; and only where that leaves several
groups in a list are members of different ones compared. So a large group of
copies costs a few comparisons for each copy, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import discard, materialize
from .components import components

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)

# Three integers each: about 30 MB. More are joined by a shuffle of the texts.
_BROADCAST_ROWS = 1_000_000

# For each of some sets: its lists; for each list, how many of the set's lists with that same
# number it can do without; and its sketch.
Listing = Callable[[list[np.ndarray]], tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply and xor-shift mixer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of the text's runs of ``words`` words, sorted; of the whole
    sequence if it has fewer words. A-Z count as a-z; only ASCII white space parts words."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Each byte's code depends on its place in the word; a word is the sum of its bytes' codes.
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    codes = scramble(_CODES[_LOWER[data]] + place.astype(np.uint64) * ODD)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    hashes = scramble(sums[ends] - sums[starts])
    n = min(words, len(hashes))
    found = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        found = scramble(found * ODD + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(found)


def parity(members: np.ndarray, bits: int = 512) -> np.ndarray:
    """For each of ``bits`` hash values, whether an odd number of members has it, as 64-bit integers.
    Two sets differ in at least as many members as these bits."""
    odd = np.bincount((members >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.uint64)


def parity_allows(one: str, two: str, percent: int) -> Column:
    """Whether sizes and parities (the first 8 integers of the sketches) leave it open that two sets are similar."""
    every, apart = F.col(f"{one}.n") + F.col(f"{two}.n"), F.abs(F.col(f"{one}.n") - F.col(f"{two}.n"))
    return (100 + percent) * F.greatest(apart, differing_bits(one, two, range(8))) <= (100 - percent) * every


def differing_bits(one: str, two: str, places: range) -> Column:
    """In how many bits the integers at ``places`` of the ``sketch`` columns of two joined tables differ."""
    return sum((F.bit_count(F.get(f"{one}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{two}.sketch", F.lit(i)))) for i in places), F.lit(0))


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents as ``id``, ``version`` and ``text``. Rows with both in common are repeats of one document."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))


def _described(texts: DataFrame, words: int, listing: Listing) -> DataFrame:
    """Every text's set: its size ``n``, two hashes of all its members, its sketch and lists."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_lists = lambda arrays: pa.array([x.view(np.int64) for x in arrays], pa.list_(pa.int64()))
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                ids, versions, some = batch.slice(i, 500).columns
                sets = [shingles(t, words) for t in some.to_pylist()]
                same = [[int(scramble(s ^ np.uint64(x)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for x in (1, 2)]
                keys, spare, sketches = listing(sets)
                yield pa.RecordBatch.from_arrays(
                    [ids, versions, pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, same), long_lists(sketches), long_lists(keys), long_lists(spare)],
                    names=["id", "version", "n", "same", "same2", "sketch", "keys", "spare"])
        pa.default_memory_pool().release_unused()  # the worker lives on and would keep it

    rows = texts.mapInArrow(task, "id long, version long, n long, same long, same2 long, sketch array<long>, keys array<long>, spare array<long>")
    return materialize(rows.withColumn("node", F.monotonically_increasing_id()))


def _similar(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough, by exact comparison of their sets."""
    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        known = lru_cache(64)(lambda text: shingles(text, words))
        def similar(a: str, b: str) -> bool:
            x, y = known(a), known(b)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([similar(a, b) for a, b in zip(left, right)], dtype=bool)

    pairs = materialize(pairs)
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    wanted = materialize(wanted.select("node", F.col("id").alias("_id"), F.col("version").alias("_version")))
    few = F.broadcast(wanted) if wanted.count() <= _BROADCAST_ROWS else wanted
    # Repeats of one document are reduced to one before its text is sent to its pairs.
    told = texts.join(few, (F.col("version") == F.col("_version")) & F.col("id").eqNullSafe(F.col("_id")))
    told = told.groupBy("node").agg(F.first("text").alias("text"))
    most = pairs.count() // 1000 + 1
    found = _with_texts(_with_texts(pairs, told, "a", most), told, "b", most)
    links = materialize(found.where(check("text_a", "text_b")).select("a", "b"))
    discard(pairs, wanted)
    return links


def _with_texts(pairs: DataFrame, told: DataFrame, side: str, most: int) -> DataFrame:
    """Add the text of one side. Texts with over ``most`` pairs, fewer than a thousand, are sent to several tasks."""
    busy = pairs.groupBy(side).agg(F.count("*").alias("parts")).where(F.col("parts") > most)
    busy = F.broadcast(busy.select(side, F.ceil(F.col("parts") / most).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = pairs.join(busy, side, "left").withColumn("part", F.pmod(F.hash("a", "b"), parts)).drop("parts")
    told = told.toDF(side, f"text_{side}").join(busy, side, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(told, [side, "part"]).drop("part")


def join_uneven(rows: DataFrame, table: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Inner join with ``table``, which has each key once and says how many ``rows`` it has.

    Keys with over a thousandth of all rows, of which there are fewer than a thousand,
    are broadcast, so that no task gets all rows of a frequent key.
    """
    most = (table.agg(F.sum(count)).first()[0] or 0) // 1000
    hot = F.broadcast(table.where(F.col(count) > most))
    rest = rows.join(hot.select(*keys), [*keys], "left_anti").join(table.where(F.col(count) <= most), [*keys])
    return rows.join(hot, [*keys]).unionByName(rest)


def shared_lists(sets: DataFrame) -> DataFrame:
    """``node`` and ``key`` of the lists in which sets meet, and ``central``, how much a set shares with others.

    A set leaves the longest lists that it can do without. All sets see the same
    order of lists, so similar ones still meet in one.
    """
    listed = sets.select("node", F.explode(F.arrays_zip("keys", "spare")).alias("list")).select("node", F.col("list.keys").alias("key"), "list.spare")
    # Most lists have one member. A set is in many lists, so none has a large share.
    shared = listed.withColumn("sharing", F.count("*").over(Window.partitionBy("key"))).where("sharing > 1")
    longest = Window.partitionBy("node", "spare").orderBy(F.desc("sharing"), "key")
    shared = shared.withColumn("central", F.sum("sharing").over(Window.partitionBy("node"))).withColumn("place", F.row_number().over(longest))
    return shared.where("place > spare").select("node", "key", "central")


def _linked(sets: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int, may_link: Callable[[str, str], Column]) -> DataFrame:
    """``node`` and ``component`` of the sets with links to others. The table ``sets`` is deleted after its last use."""
    meeting = materialize(shared_lists(sets.join(nodes.select("node"), "node", "left_semi")))
    discard(sets)
    # A list's head is its member that shares most with others: of a text and its copies, the text.
    heads = meeting.groupBy("key").agg(F.min(F.struct(-F.col("central"), "node")).alias("best"), F.count("*").alias("sharing"))
    heads = heads.where("sharing > 1")
    members = materialize(meeting.join(heads, "key").select("key", "node", F.col("best.node").alias("head")))
    discard(meeting)

    known = nodes.select("node", "n", "sketch")
    tried = members.where("node != head").select("node", "head").distinct()
    tried = tried.join(known.alias("one"), "node").join(known.withColumnRenamed("node", "head").alias("two"), "head")
    tried = tried.where(may_link("one", "two")).select(F.col("node").alias("a"), F.col("head").alias("b"))
    links = _similar(tried, texts, nodes, words, percent)
    groups = materialize(components(links))
    # Lists whose members are not all in one group: compare those of different groups.
    named = members.join(groups.toDF("node", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    several = named.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("key")
    apart = materialize(named.join(several, "key", "left_semi").join(known, "node").select("key", "node", "group", "n", "sketch"))
    discard(members)
    pairs = apart.alias("one").join(apart.alias("two"), (F.col("one.key") == F.col("two.key")) & (F.col("one.node") > F.col("two.node")) & (
        F.col("one.group") != F.col("two.group")) & may_link("one", "two"))
    more = _similar(pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct(), texts, nodes, words, percent)
    discard(apart)
    if not more.isEmpty():
        discard(groups)
        groups = materialize(components(links.union(more)))
    discard(links, more)
    return groups


def group_texts(docs: DataFrame, words: int, percent: int, listing: Listing, may_link: Callable[[str, str], Column],
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of ``docs``: ``id``, ``version``, ``n`` (members of its set) and ``first``,
    the id and version of the first document in its group.

    Groups are what links connect; a link is a Jaccard similarity of at least
    ``percent`` in a hundred. The first document has the smallest id, those without an
    id come last. A document without words is a group of its own. Ids may be null or
    repeated: every row is judged by its own text.
    """
    texts = _named(docs, id_col, text_col)
    sets = _described(texts, words, listing)
    # Equal sets count as one node of the graph. Its number is that of its first row.
    ahead = F.struct(F.col("id").isNull().alias("last"), "id", "version", "node")
    nodes = sets.where("n > 0").groupBy("n", "same", "same2").agg(F.min(ahead).alias("own"), F.count("*").alias("copies"))
    nodes = nodes.select("n", "same", "same2", "own.*", "copies").join(sets.select("node", "sketch"), "node")
    nodes = materialize(nodes)
    small = materialize(sets.select("id", "version", "n", "same", "same2"))
    groups = _linked(sets, nodes, texts, words, percent, may_link)

    named = nodes.join(groups, "node", "left").select(
        "n", "same", "same2", "copies", F.struct("last", "id", "version").alias("own"), F.coalesce("component", "node").alias("component"))
    firsts = named.groupBy("component").agg(F.min("own").alias("own"), F.count("*").alias("sets"))
    named = join_uneven(named.drop("own"), materialize(firsts), ["component"], "sets")
    named = materialize(named.select("n", "same", "same2", "copies", F.struct("own.id", "own.version").alias("first")))
    discard(nodes, groups)
    with_words = join_uneven(small, named, ["n", "same", "same2"], "copies").select("id", "version", "n", "first")
    return with_words.union(small.where("n = 0").select("id", "version", "n", F.struct("id", "version")))


def first_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are the first of their group in ``groups`` (from ``group_texts``). Repeated rows stay once.

    Only ids and versions are compared: those of rows that go, or that are there more
    than once, are sent to the documents, whose texts stay where they are.
    """
    first = (F.col("version") == F.col("first.version")) & F.col("id").eqNullSafe(F.col("first.id"))
    rows = groups.groupBy(F.col("id").alias("_id"), F.col("version").alias("_own")).agg(
        F.bool_or(first).alias("_stays"), F.count("*").alias("_rows"))
    listed = materialize(rows.where("not _stays or _rows > 1").select("_id", "_own", "_stays"))
    few = F.broadcast if listed.count() <= _BROADCAST_ROWS else lambda table: table
    own = docs.withColumn("_version", F.xxhash64(text_col))
    same = (F.col("_version") == F.col("_own")) & F.col(id_col).eqNullSafe(F.col("_id"))
    repeated = own.join(few(listed.where("_stays")), same, "left_semi").dropDuplicates([id_col, "_version"])
    return own.join(few(listed), same, "left_anti").unionByName(repeated).drop("_version")
