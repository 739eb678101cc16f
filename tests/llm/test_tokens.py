import os
import tracemalloc
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfspark.llm import packing, token_files
from shelfspark.llm.tokens import Encoder

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_ids(name: str, texts: list[str]) -> list[list[int]]:
    known = Tokenizer.from_file(os.path.join(FOLDER, name))
    return [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts_do(name, texts):
    odd = ["don't 'tis I'LL 3.5kg x_y \"a\",b", "a  b\n\n c \n", "  lead", "tail ", "É́a ΑΣ İx ½² <|endoftext|>", "a\0b \0", "a\x01b \x01 c", "end <|endoftext|>", "<|startoftext|>a<|ENDOFTEXT|>  b", "x  y　z"]
    every = [t or "" for t in texts.values()] + odd
    got = [np.frombuffer(b, "<u4").tolist() for b in Encoder(os.path.join(FOLDER, name)).encode(every)]
    assert got == plain_ids(name, every)


def test_packed_pieces_rebuild_every_document_within_the_limits(docs, no_docs, texts):
    limits = packing.Limits(tokens=256, segments=20, loss_tokens=200)
    rows = packing.pack(docs.withColumn("prompt", docs["lang"]), os.path.join(FOLDER, "word_bpe_49k.json"), 1, prompt_col="prompt", limits=limits).collect()
    prompts = dict(zip(texts, plain_ids("word_bpe_49k.json", ["" if i % 7 == 0 else "xx" for i in texts])))
    expected = {i: prompts[i] + ids + [1] for i, ids in zip(texts, plain_ids("word_bpe_49k.json", [t or "" for t in texts.values()]))}
    got: dict[int, list[int]] = {i: [] for i in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id]) and r.doc_tokens == len(expected[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.loss_tokens == r.length - max(0, min(len(prompts[r.doc_id]) - r.start, r.length))
    assert got == expected
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequences.setdefault(r.sequence_id, []).append(r)
    for own in sequences.values():
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        total = sum(r.length for r in own)
        assert total & (total - 1) == 0 and total <= 256 and len(own) <= 20 and sum(r.loss_tokens for r in own) <= 200
    assert packing.pack(no_docs, os.path.join(FOLDER, "word_bpe_49k.json"), 1).count() == 0


def test_token_files_round_trip(spark, scratch, docs, no_docs, texts):
    path = f"{scratch}/{uuid4().hex}"
    token_files.write_token_files(docs, f"file://{path}", os.path.join(FOLDER, "byte_bpe_50k.json"), 2)
    rows = token_files.read_token_files(spark, f"file://{path}").orderBy("doc_id").collect()
    start = 0
    for r, ids in zip(rows, plain_ids("byte_bpe_50k.json", [t or "" for _, t in sorted(texts.items())]), strict=True):
        assert np.frombuffer(r.ids, "<u4").tolist() == ids + [2] and (r.start, r.n_tokens) == (start, len(ids) + 1)
        start += r.n_tokens
    token_files.write_token_files(no_docs, f"file://{path}-none", os.path.join(FOLDER, "byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, f"file://{path}-none").count() == 0


def test_words_are_known_wherever_they_stand():
    known = Encoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    known.encode(["word\nword word\nword"])
    # A word at the start of a line is no other word, and plain words skip the steps before the model.
    assert known.direct and set(known.pieces) == {"word", " word", "\n"}


def test_known_words_take_little_room():
    known = Encoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    # Made-up words, as many as a worker meets in some thousand documents.
    words = ["".join(chr(97 + n // 26**i % 26) for i in range(5)) for n in range(100_000)]
    tracemalloc.start()
    known.encode([" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)])
    left, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert left + pa.total_allocated_bytes() < 10_000_000
