"""Token ids as flat binary files that training code can memory-map.

A data set is a folder of shards in ascending order of document id. Shard
``00017`` is two files:

- ``00017.ids``: the documents' token ids one after another, little-endian
  unsigned integers of 16 bits where the vocabulary allows it, else 32;
- ``00017.docs``: 64-bit integers: the document ids, then the offset of each
  document's first token in the shard, then the shard's number of tokens.

``shards`` beside them is a small Parquet table with each shard's sizes, from
whose prefix sums a token's place in the whole data set follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder, parts

# Stands in the files for a null document id; such documents come first.
_NO_ID = -(1 << 63)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` and write the shards to ``path``.

    ``path`` is a new folder that all executors reach. Files appear under their
    names only when complete, so a task that is run again replaces its own.
    A null text counts as empty; rows with equal ids are all written, in any
    order; an empty table gives a data set without shards.
    """
    ordered = docs.select(F.coalesce(F.col(id_col), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        kind = "<u2" if known.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        store, folder = fs.FileSystem.from_uri(path)
        shard, ids, sizes = TaskContext.get().partitionId(), [], []
        name, part = f"{folder}/{shard:05d}", f"{folder}/.{uuid4().hex}"
        with store.open_output_stream(part) as out:
            for batch in batches:
                for rows in parts(batch):
                    some, texts = rows.columns
                    encoded = known.encode(texts, end_id)
                    out.write(np.frombuffer(b"".join(encoded), "<u4").astype(kind).tobytes())
                    ids += some.to_pylist()
                    sizes += [len(e) // 4 for e in encoded]
        if not ids:
            store.delete_file(part)
            return
        store.move(part, f"{name}.ids")
        with store.open_output_stream(part) as out:
            out.write(np.array([*ids, *accumulate(sizes, initial=0)], "<i8").tobytes())
        store.move(part, f"{name}.docs")
        row = [[shard], [kind], [len(ids)], [sum(sizes)]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["shard", "kind", "docs", "tokens"])

    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder)
    ordered.mapInArrow(task, "shard long, kind string, docs long, tokens long").write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a data set: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    shards = spark.read.parquet(f"{path}/shards")
    # One row per shard, so this window is small whatever the corpus holds.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for row in (r for b in batches for r in b.to_pylist()):
            name, n = f"{folder}/{row['shard']:05d}", row["docs"]
            index = np.frombuffer(_mapped(store, f"{name}.docs"), "<i8")
            ids, offsets, flat = index[:n], index[n:], np.frombuffer(_mapped(store, f"{name}.ids"), row["kind"])
            for i in range(0, n, 500):
                at = offsets[i : i + 501]
                own = [flat[a:b].astype("<u4").tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i : i + 500]), pa.array(at[:-1] + row["base"]), pa.array(np.diff(at)),
                     pa.array(own, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    spread = based.repartition(max(1, shards.count()))
    rows = spread.mapInArrow(task, "doc_id long, start long, n_tokens long, ids binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def _mapped(store: fs.FileSystem, file: str) -> pa.Buffer:
    """The file's bytes: mapped into memory where the store is a file system, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(file).read_buffer()
    with store.open_input_file(file) as f:
        return f.read_buffer()
