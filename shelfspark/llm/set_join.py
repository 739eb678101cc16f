"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

A size-aware heavy-light join. Similar sets differ in few members, so:

- light (small) sets enumerate their subsets of each size that a similar set
  can share with them, and meet in a common subset;
- heavy (large) sets are dealt into parts by hash, more than a similar set can
  differ in, and meet in the inverted list of an equal part. As enough parts are
  equal, it does to list each set under its rarest parts. So texts that have no more
  than a frequent passage in common don't meet.

The boundary is the largest size at which the subsets cost no more rows than the
parts. Sets in the same list are candidates. Sizes and parity bits, more for larger
sets, rule most wrong ones out; the similarity of the others is computed from their texts.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_copies import ODD, differing_bits, group_texts, parity, scramble

# A heavy group spans sizes up to this many times its smallest.
_SPAN = 1.5


class Plan:
    """How sets of each size are listed, for a least similarity of ``percent`` in a hundred."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.light = 1  # the largest light size: up to it, subsets cost no more rows than parts
        while self._subsets(self.light + 1) <= self.parts(int(_SPAN * (self.light + 1))):
            self.light += 1

    def partner(self, size: int) -> int:
        """Members of the smallest set similar to one of ``size``."""
        return ceil(self.percent * size / 100)

    def apart(self, a: int, b: int) -> int:
        """The most members that only one of two similar sets of these sizes has."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def missing(self, size: int) -> int:
        """The most members that a similar set can lack."""
        return size - self.partner(size)

    def parts(self, largest: int) -> int:
        """Parts of the sets in a heavy group: some more than can differ, as a few are empty."""
        return ceil(1.1 * (self.apart(largest, largest) + 1)) + 8

    def _subsets(self, size: int) -> int:
        return sum(comb(size, i) for i in range(self.missing(size) + 1))

    def groups(self, size: int) -> tuple[int, ...]:
        """The largest sizes of the heavy groups that a set is listed in: its own, and the
        next if that has similar sets."""
        top, found = self.light, []
        while self.partner(top + 1) <= size:
            low, top = top + 1, int(_SPAN * (top + 1))
            if size <= top:
                found.append(top)
        return tuple(found)

    def keys(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that a set could belong to, and for each how many of its kind can be left out."""
        size, codes = len(members), scramble(members ^ ODD)
        found, spare = [], []
        if 0 < size <= self.light:
            total = codes.sum(dtype=np.uint64)
            for lacking in range(self.missing(size) + 1):
                gone = np.array([sum(int(codes[i]) for i in some) % (1 << 64) for some in combinations(range(size), lacking)], np.uint64)
                found.append(scramble(np.uint64(total) - gone + np.full(1, size - lacking, np.uint64) * ODD))
                spare.append(0)
        for largest in self.groups(size) if size else ():
            n = self.parts(largest)
            part = (members % np.uint64(n)).astype(np.int64)
            sums = np.zeros(n, np.uint64)
            np.add.at(sums, part, codes)
            used = np.flatnonzero(np.bincount(part, minlength=n))
            found.append(scramble(sums[used] + scramble(used.astype(np.uint64) + np.uint64(largest << 20))))
            spare.append(max(0, len(used) - 1 - self.apart(size, min(largest, 100 * size // self.percent))))
        return np.concatenate([np.zeros(0, np.uint64), *found]), np.repeat(np.array(spare, np.int64), [len(x) for x in found])


def sketch(members: np.ndarray) -> np.ndarray:
    """A set's parities: 512 bits, doubled until there is one for each member. With fewer, large sets would all look alike."""
    return parity(members, 512 << max(0, (len(members) - 1).bit_length() - 9))


def may_link(one: str, two: str, percent: int) -> Column:
    """Whether sizes and parities of two sets leave it open that they are similar.

    The longer sketch is folded to the length of the other. Where once isn't enough,
    one set is over twice as large as the other, and their sizes rule the pair out."""
    a, b = F.col(f"{one}.sketch"), F.col(f"{two}.sketch")
    length = F.least(F.size(a), F.size(b))
    folded = lambda x: F.transform(F.slice(x, 1, length), lambda v, i: v.bitwiseXOR(F.coalesce(F.get(x, i + length), F.lit(0))))
    bits = F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    # Most sketches have the least length, 8 integers. Comparing those one by one is many times faster.
    bits = F.when(F.greatest(F.size(a), F.size(b)) == 8, differing_bits(one, two, range(8))).otherwise(bits)
    most = (100 - percent) * (F.col(f"{one}.n") + F.col(f"{two}.n"))
    return ((100 + percent) * F.abs(F.col(f"{one}.n") - F.col(f"{two}.n")) <= most) & ((100 + percent) * bits <= most)


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group, in the form of ``near_copies.group_texts``."""
    if percent < 50:
        raise ValueError("below a similarity of 50 in a hundred, small sets could miss each other")
    plan = Plan(percent)

    def listing(sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        listed = list(map(plan.keys, sets))
        return [keys for keys, _ in listed], [spare for _, spare in listed], list(map(sketch, sets))

    return group_texts(docs, words, percent, listing, lambda one, two: may_link(one, two, percent), id_col, text_col)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's group: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred (50 or more); groups are
    what links connect. Every row gets a result by its own text, also without an id or
    with another row's. Documents without words, such as null texts, are alone; a group
    without any id has a null ``component_id``. Other columns are ignored.
    """
    found = group_similar(docs, words, percent, id_col, text_col)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("first.id").alias("component_id"))
