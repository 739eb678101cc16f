"""Token ids of whole texts, with the ids of repeated words looked up.

Most of a corpus is made of few distinct words, and the tokenizers used here
encode each word without regard to its neighbours. So texts are cut where the
tokenizer certainly cuts them too, a few megabytes at a time, each different
word is looked up once, and only words not seen before are encoded.
Texts that spell out one of the tokenizer's special tokens are encoded whole.
The result equals encoding each text in one piece.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# White space as Unicode defines it; str.split() also cuts at U+001C to U+001F.
_SPACE = "\t-\r \x85\xa0  -     　"
_SPACED_WORD = re.compile(f"[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]?[^{_SPACE}]+")
_RUN_OF_SPACE = re.compile(r"\s\s")
# The sign by which tokenizers of bytes name a byte, where that is not Latin-1's.
_BYTE_SIGNS = dict(zip([*range(10), *range(11, 33), *range(127, 161), 173], [*range(256, 266), *range(267, 324)]))
# Letters that stay one code point whatever the form of normalization, and as small letters.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿŒœА-яЁё"
# Such a letter or a digit never shares a token with a sign after it, unless that is an apostrophe.
_BEFORE_SIGN = rf"([0-9{_LETTER}])([!-&(-/:-@\[-`{{-~])"
# Words whose ids are kept before the table is begun anew: about 10 MB.
_MOST_WORDS = 300_000
# Bytes of text that are cut at once.
_PART = 4_000_000


class Encoder:
    """Encodes texts with one tokenizer file.

    Two kinds of tokenizer are supported: those that ignore white space and
    those that keep a single space with the word after it.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        a, b, spaced, both, upper = (self._ids(x) for x in ("a", "b", " b", "a b", "A"))
        self.ignores_space = both == a + b
        if not self.ignores_space and both != a + spaced:
            raise ValueError(f"{path} does not encode words independently")
        self.ignores_case = upper == a
        # Words of plain letters go straight to the model, unless the tokenizer changes or cuts them first.
        self.model = self.tokenizer.model
        long = string.ascii_letters if not self.ignores_case else string.ascii_lowercase
        probes = [w for x in ("a", "the", "aabab", long, "éßœя") for w in ((x,) if self.ignores_space else (x, f" {x}"))]
        self.direct = self._direct(probes) == [self._ids(w) for w in probes]
        # The words met so far, the number of ids of each, and all their ids one after another.
        self.known, self.sizes, self.table = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    @property
    def pieces(self) -> list[str]:
        """What texts were cut into so far, as far as its ids are kept."""
        return self.known.to_pylist()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _direct(self, words: list[str]) -> list[list[int]]:
        """The ids of words of plain letters, without the steps that come before the model."""
        text = "\n".join(words)
        signs = (text.lower() if self.ignores_case else text).encode().decode("latin-1").translate(_BYTE_SIGNS)
        return [[t.id for t in self.model.tokenize(w)] for w in signs.split("\n")]

    def _cut(self, texts: pa.StringArray) -> pa.ListArray:
        if self.ignores_space:
            return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _BEFORE_SIGN, r"\1 \2"))
        marked = pa.array(map(self._marked, texts.to_pylist()), pa.string())
        return pc.split_pattern(pc.replace_substring_regex(marked, _BEFORE_SIGN, "\\1\0\\2"), "\0")

    def _marked(self, text: str) -> str:
        """The text with a mark wherever white space parts words."""
        if _RUN_OF_SPACE.search(text):
            return "\0".join(_SPACED_WORD.findall(text))
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0")

    def _learn(self, words: pa.StringArray) -> None:
        """Add words to those known."""
        direct = pc.and_(pc.match_substring_regex(words, f"^ ?[{_LETTER}]+$"), self.direct)
        plain, others = words.filter(direct), words.filter(pc.invert(direct))
        found = self._direct(plain.to_numpy(zero_copy_only=False)) if len(plain) else []
        found += [e.ids for e in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        self.known = pa.concat_arrays([self.known, plain, others])
        self.sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int32, len(found)))
        self.table = np.append(self.table, np.fromiter(chain.from_iterable(found), np.uint32))

    def _encode_part(self, texts: pa.StringArray) -> list[bytes]:
        plain = pc.ascii_lower(texts) if self.ignores_case else texts
        whole = pc.match_substring(texts, "\0")
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token, ignore_case=True))
        cut = self._cut(pc.if_else(whole, "", plain))
        words = cut.flatten().dictionary_encode()
        if len(self.known) > _MOST_WORDS:
            self.known, self.sizes, self.table = self.known[:0], self.sizes[:0], self.table[:0]
        place = pc.index_in(words.dictionary, self.known)
        new, n = words.dictionary.filter(place.is_null()), len(self.known)
        self._learn(new)
        place = pc.replace_with_mask(place, place.is_null(), pc.add(pc.index_in(new, self.known[n:]), pa.scalar(n, pa.int32())))
        # The ids of all words one after another, as they stand in the texts.
        at, starts = words.indices.to_numpy(), np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        own, starts = self.sizes[place.to_numpy()][at], starts[place.to_numpy()][at]
        ends = np.cumsum(own, dtype=np.int32)
        ids = self.table[np.repeat(starts - ends + own, own) + np.arange(own.sum(), dtype=np.int32)].tobytes()
        bounds = (4 * np.append(0, ends).astype(np.int64)[cut.offsets.to_numpy()]).tolist()
        out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            out[i] = array("I", self._ids(texts[i].as_py())).tobytes()
        return out

    def encode(self, texts: Sequence[str | None] | pa.StringArray, end_id: int | None = None) -> list[bytes]:
        """Each text's ids, then ``end_id``, as unsigned 32-bit integers. Null counts as empty."""
        end = b"" if end_id is None else array("I", [end_id]).tobytes()
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        return [ids + end for part in _parts(texts, texts) for ids in self._encode_part(part)]


def _parts(rows: pa.Array | pa.RecordBatch, texts: pa.StringArray) -> Iterator[pa.Array | pa.RecordBatch]:
    """``rows`` in runs whose texts have about as many bytes as are cut at once."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // _PART
    starts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
    return (rows.slice(a, b - a) for a, b in zip(starts, starts[1:]))


def parts(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch of rows in runs with a few megabytes of text each, so that their ids take little room."""
    return _parts(batch, batch.column(text))


def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``; workers are reused, and so are the words they know."""
    pa.default_memory_pool().release_unused()  # what the worker's earlier tasks needed
    kept = sys.modules.setdefault("_encoders_of_this_worker", ModuleType("_encoders_of_this_worker"))
    if path not in kept.__dict__:
        kept.__dict__[path] = Encoder(path)
    return kept.__dict__[path]
