"""Near-duplicate documents by SuperMinHash signatures.

Each member of a set ranks all slots of the signature in an order of its own, and a
slot keeps the member that ranks it first, ties going by a random number. Two
sets agree in a slot as often as they are similar. Since a member has a
different rank in every slot, the estimate varies less than with independent hashes.

The ranks are taken one after another for all members at once, and a set is
finished as soon as every slot has been reached: after a rank or two for a long text.

Slots are put together in bands. Documents that agree in a whole band are
candidates; their sets are compared in full, and what links connect is a group.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_copies import ODD, differing_bits, group_texts, parity, parity_allows, scramble

_OPEN = np.uint64((1 << 64) - 1)
# Chance that two sets of the least similarity agree in no band.
_MISSED = 1e-5
_MOST_SLOTS = 350


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % i for i in range(2, int(n**0.5) + 1))


class Bands:
    """How signatures are cut for a least similarity of ``percent`` in a hundred."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.rows = 1
        while self._bands(percent, self.rows + 1) * (self.rows + 1) <= _MOST_SLOTS:
            self.rows += 1
        self.bands = self._bands(percent, self.rows)
        # The orders below need a prime number of slots; the few beyond the bands only enter the sketch.
        self.slots = next(n for n in range(self.bands * self.rows, 10**6) if _is_prime(n))
        # Slots of similar sets differ in half the bits of the disagreeing ones; 6 standard deviations are allowed.
        share = (100 - percent) / 200
        self.most_bits = ceil(self.slots * share + 6 * (self.slots * share * (1 - share)) ** 0.5)

    @staticmethod
    def _bands(percent: int, rows: int) -> int:
        agree = (percent / 100) ** rows
        return ceil(log(_MISSED) / log(1 - agree)) if agree < 1 else 1

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of slots for each set; all open for an empty one."""
        slots = self.slots
        found = np.full((len(sets), slots), _OPEN)
        # Sets of about the same size finish together.
        order = np.argsort([len(s) for s in sets], kind="stable")
        ends = np.cumsum([len(sets[i]) for i in order]) // 50_000
        for some in np.split(order, np.flatnonzero(np.diff(ends)) + 1):
            self._fill(found, some, [sets[i] for i in some])
        return found

    def _fill(self, found: np.ndarray, rows: np.ndarray, sets: list[np.ndarray]) -> None:
        own = np.repeat(rows, [len(s) for s in sets])
        members = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
        slots, flat = np.int64(self.slots), found.reshape(-1)
        # A member's order is slot, slot + step, slot + 2 * step, ...: for any two slots its
        # ranks are distributed as in a random order, which is all that the variance depends on.
        lot = scramble(members ^ ODD)
        slot, step = (lot % np.uint64(slots)).astype(np.int64), ((lot >> np.uint64(32)) % np.uint64(slots - 1)).astype(np.int64) + 1
        for rank in range(self.slots):
            if not len(own):
                return
            lot = scramble(members + np.uint64((rank + 1) * int(ODD) % (1 << 64)))
            np.minimum.at(flat, own * slots + slot, (lot >> np.uint64(16)) | np.uint64(rank << 48))
            left = (found[rows] == _OPEN).any(axis=1)
            if not left.all():
                rows, still = rows[left], np.isin(own, rows[left])
                own, members, slot, step = own[still], members[still], slot[still], step[still]
            slot = slot + step
            slot[slot >= slots] -= slots

    def list_sets(self, sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """Each set's bands as 64-bit keys, none for an empty set; that no band can be left out; and
        the set's parities, then one bit of every slot."""
        found = self.signatures(sets)
        banded = found[:, : self.bands * self.rows].reshape(len(sets), self.bands, self.rows)
        keys = np.tile(scramble(np.arange(1, self.bands + 1, dtype=np.uint64)), (len(sets), 1))
        for i in range(self.rows):
            keys = scramble(keys * ODD + banded[:, :, i])
        bits = np.zeros((len(sets), 64 * self.longs), bool)
        bits[:, : self.slots] = found & np.uint64(1)
        keys = [k if len(s) else k[:0] for k, s in zip(keys, sets)]
        return keys, [np.zeros(len(k), np.int64) for k in keys], [
            np.append(parity(s), b) for s, b in zip(sets, np.packbits(bits, axis=1).view(np.uint64))]

    @property
    def longs(self) -> int:
        return -(-self.slots // 64)

    def may_link(self, one: str, two: str) -> Column:
        """Whether sizes and sketches of two sets leave it open that they are similar.
        Parities tell small sets apart, signatures large ones."""
        return parity_allows(one, two, self.percent) & (differing_bits(one, two, range(8, 8 + self.longs)) <= self.most_bits)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's group: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred, which is confirmed on the
    whole sets; a pair just at the limit is overlooked with a chance of 1 in 100,000.
    Every row gets a result by its own text, also without an id or with another row's.
    Documents without words, such as null texts, are alone; a group without any id has
    a null ``component_id``. Other columns are ignored.
    """
    bands = Bands(percent)
    found = group_texts(docs, words, percent, bands.list_sets, bands.may_link, id_col, text_col)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("first.id").alias("component_id"))
