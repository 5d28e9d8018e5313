"""Harmonic packing of tokenised documents into training sequences.

Pieces of documents are classed by reciprocal capacities: a piece of class k is
at most 1/k of a sequence long, and exactly k of them fill one.  Each worker
fills the sequences of every class on its own, so nothing is exchanged between
workers.  A piece much shorter than its class allows is first cut at the next
smaller class, which keeps the padding small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablecensus.llm.tokens import encoder

PACKED = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_lengths(length: int, capacity: int, slack: float = 0.02, shortest: int = 16) -> list[int]:
    """Lengths of the pieces of a document, each within ``slack`` of the capacity
    of its class, or too short to cut further."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        limit = capacity // (capacity // rest)
        if limit - rest <= slack * limit or rest <= shortest:
            pieces.append(rest)
            break
        pieces.append(capacity // (capacity // rest + 1))
        rest -= pieces[-1]
    return pieces


class HarmonicPacker:
    """Fills sequences of one worker; ``add`` and ``finish`` give finished rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            yield doc, start, len(ids) // 4, ids, doc_tokens, self.next_sequence, offset
            offset += len(ids) // 4
        self.next_sequence += 1

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        start, total = 0, len(ids) // 4
        for length in cut_lengths(total, self.capacity):
            size_class = self.capacity // length
            waiting = self.open.setdefault(size_class, [])
            waiting.append((doc, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(waiting) == size_class:
                yield from self._close(self.open.pop(size_class))

    def finish(self) -> Iterator[tuple]:
        """Sequences that stayed incomplete share new ones, cut where one is full."""
        shared, room = [], self.capacity
        for size_class in sorted(self.open):
            for doc, start, ids, doc_tokens in self.open[size_class]:
                while ids:
                    shared.append((doc, start, ids[:4 * room], doc_tokens))
                    taken = min(room, len(ids) // 4)
                    start, ids, room = start + taken, ids[4 * taken:], room - taken
                    if not room:
                        yield from self._close(shared)
                        shared, room = [], self.capacity
        if shared:
            yield from self._close(shared)
        self.open = {}


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its id, ``start`` in the document, ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and the
    ``offset`` in that sequence.

    Every document ends with ``end_id``; a null or empty text has that id alone.
    Each id lies in exactly one piece.  Repeated rows are packed once each, other
    columns are ignored.  A worker holds less than one sequence per class.
    """
    kept = docs.select(id_col, text_col)
    end = np.array([end_id], "<u4").tobytes()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc, ids in zip(batch[id_col], encode(batch[text_col]), strict=True):
                rows.extend(packer.add(doc, ids + end))
                if len(rows) >= 4096:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=names)
        yield pd.DataFrame(list(packer.finish()), columns=names)

    return kept.mapInPandas(work, f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, {PACKED}")
