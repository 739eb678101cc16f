"""Packing examples of uneven length into training sequences.

Vector bin packing with the dot-product heuristic: a sequence has room for so
many tokens, segments and loss-bearing tokens, an example takes some of each,
and the example whose needs point most in the direction of the room left goes
in next. When nothing fits whole, an example is cut to fill the gap.

Every Spark task packs the examples it reads, from a pool of bounded size, so
there is no shuffle, no group to collect and no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder, parts

# Examples a task chooses from.
_POOL = 256
_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("loss_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Packer:
    """Packs a stream of examples; ``sequences`` yields lists of (example, start, length)."""

    def __init__(self, limits: Limits) -> None:
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.examples: list = [None] * _POOL
        self.start = np.zeros(_POOL, dtype=np.int64)
        self.need = np.zeros((_POOL, 3), dtype=np.int64)  # an empty slot needs no segment

    def sequences(self, examples: Iterator[tuple]) -> Iterator[list[tuple]]:
        """``examples``: tuples that begin with the number of tokens (at least 1) and of
        those without loss, which come first."""
        free, done = list(range(_POOL)), False
        while True:
            while free and not done:
                if (example := next(examples, None)) is None:
                    done = True
                else:
                    i = free.pop()
                    self.examples[i], self.start[i] = example, 0
                    self.need[i] = example[0], 1, example[0] - example[1]
            if len(free) == _POOL:
                return
            yield from self._cut_at_powers(self._fill(free))

    def _fill(self, free: list[int]) -> list[tuple]:
        room, placed = self.most.copy(), []
        while room.min() > 0 and self.need[:, 1].any():
            fits = (self.need <= room).all(axis=1) & (self.need[:, 1] > 0)
            if fits.any():
                i = int(np.argmax(np.where(fits, self.need @ (room / self.most**2), -1)))
                length = int(self.need[i, 0])
            else:
                i = int(np.argmax(self.need[:, 0]))
                silent = int(self.need[i, 0] - self.need[i, 2])
                length = int(min(room[0], silent + room[2]))
            # Tokens without loss come first in an example, so a cut takes them first.
            silent = int(min(length, self.need[i, 0] - self.need[i, 2]))
            placed.append((self.examples[i], int(self.start[i]), length))
            room -= (length, 1, length - silent)
            self.start[i] += length
            self.need[i] -= (length, 0, length - silent)
            if self.need[i, 0] == 0:
                self.need[i], self.examples[i] = 0, None
                free.append(i)
        return placed

    def _cut_at_powers(self, placed: list[tuple]) -> Iterator[list[tuple]]:
        """A sequence that stayed short, as sequences of powers of two tokens, which need no padding."""
        left = sum(x[2] for x in placed)
        if left == self.most[0]:
            yield placed
            return
        placed = placed[::-1]
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            part = []
            while size:
                example, start, length = placed.pop()
                if length > size:
                    placed.append((example, start + size, length - size))
                    length = size
                part.append((example, start, length))
                size -= length
            yield part


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    prompt_col: str | None = None, limits: Limits = Limits(),
) -> DataFrame:
    """Token sequences for training: one row per piece of a document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers, ``start`` its place in the document (the prompt's ids, the text's,
    then ``end_id``), ``offset`` its place in the sequence. Tokens of the
    prompt bear no loss. A null or empty text is packed as ``end_id`` alone; an
    empty table gives no rows; other columns are ignored; equal rows are packed
    as often as they occur.
    """
    prompt = F.lit("") if prompt_col is None else F.col(prompt_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known = encoder(tokenizer)
        for batch in batches:
            for part in parts(batch):
                ids, texts, prompts = part.columns
                for doc, before, own in zip(ids.to_pylist(), known.encode(prompts), known.encode(texts, end_id)):
                    yield (len(before) + len(own)) // 4, len(before) // 4, doc, before + own

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        for placed in Packer(limits).sequences(examples(batches)):
            offset = 0
            for (n, silent, doc, ids), start, length in placed:
                loss = min(length, max(0, start + length - silent))
                out.append((doc, start, length, n, loss, sequence, offset, ids[4 * start : 4 * (start + length)]))
                offset += length
            sequence += 1
            if len(out) >= 2000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return rows.mapInArrow(task, "doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
                                 "sequence_id long, offset long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
