"""Token files: documents' ids in order, as compressed byte planes with an index.

A chunk holds the ids of some whole documents.  They are cut into blocks of a
fixed size, and each block is turned from a list of 32-bit ids into four byte
planes (all lowest bytes, then all second bytes, ...), which compress far
better; zstandard compresses each plane on its own.  Chunks lie in Parquet
files, so that Spark writes them to any store and commits them as a whole; the
index beside each chunk says which documents it holds and where they start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecensus.llm.tokens import encoder

CHUNK = "part int, first long, n_ids long, planes array<binary>, doc_starts array<long>, doc_lengths array<long>"


def to_planes(ids: bytes, block_ids: int, level: int = 1) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, four for each block."""
    raw = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    pack = zstandard.ZstdCompressor(level=level).compress
    return [pack(np.ascontiguousarray(raw[i:i + block_ids, plane]).tobytes())
            for i in range(0, len(raw), block_ids) for plane in range(4)]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that :func:`to_planes` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for i in range(0, len(planes), 4):
        blocks.append(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i:i + 4]], axis=1).tobytes())
    return b"".join(blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, block_ids: int = 65_536, chunk_ids: int = 262_144,
                      partitions: int | None = None) -> None:
    """Write every document's ids in ascending id order to a new folder ``path``.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Documents with one id stay beside each other.  A chunk is closed once it has
    ``chunk_ids`` ids, so only a single very long document makes a larger one.
    ``partitions`` is the number of files, by default the session's number of
    shuffle partitions.
    """
    kept = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    by_id = (kept.repartitionByRange(partitions, "doc") if partitions else kept.repartitionByRange("doc")
             ).sortWithinPartitions("doc")
    end = np.array([end_id], "<u4").tobytes()
    schema = f"{CHUNK}, docs array<{kept.schema['doc'].dataType.simpleString()}>"

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first = TaskContext.get().partitionId(), 0
        names, lengths, held, size = [], [], [], 0

        def closed() -> pd.DataFrame:
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            return pd.DataFrame({"part": [part], "first": [first], "n_ids": [size], "planes": [to_planes(b"".join(held), block_ids)],
                                 "doc_starts": [starts], "doc_lengths": [lengths], "docs": [names]})

        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for name, ids in zip(batch["doc"], encode(batch["text"]), strict=True):
                names.append(name)
                held.append(ids + end)
                lengths.append(len(ids) // 4 + 1)
                size += lengths[-1]
                if size >= chunk_ids:
                    yield closed()
                    first, names, lengths, held, size = first + size, [], [], [], 0
        if names:
            yield closed()

    by_id.mapInPandas(work, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, *, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    chunks = spark.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    kind = chunks.schema["docs"].dataType.elementType.simpleString()

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = from_planes(row.planes)
                cuts = [(4 * int(a), 4 * int(a + n)) for a, n in zip(row.doc_starts, row.doc_lengths, strict=True)]
                yield pd.DataFrame({id_col: row.docs, "start": row.doc_starts + row.first + row.before, "n_tokens": row.doc_lengths,
                                    "ids": [ids[a:b] for a, b in cuts]})

    # One row per written file, so small enough for every worker.
    return chunks.join(F.broadcast(files), "part").mapInPandas(
        work, f"`{id_col}` {kind}, start long, n_tokens long, ids binary")
