"""Compact codes for vectors: product quantisation with whole numbers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  The search for the nearest entry goes by
coarse grid cells.  The first part seen in a cell computes every entry's smallest
and largest distance to that cell's box; entries that are further away at their
nearest than another one at its farthest can't win anywhere in the box.  The
others are remembered for the cell, and only they are compared with the parts
that fall into it.  The result is that of comparing all entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CellSearch:
    """Nearest codebook entries, with the entries worth comparing remembered by cell.

    ``entries`` has one whole-number row each; a cell is ``width`` wide along every
    axis.  At most ``remembered`` cells are kept, after which the memory starts afresh.
    """

    def __init__(self, entries: np.ndarray, width: int = 64, remembered: int = 100_000):
        self.entries, self.width, self.remembered = entries, width, remembered
        self._cells: dict[bytes, np.ndarray] = {}

    def _worth_comparing(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries are nearest to some point of its box, judged by distance bounds."""
        nearest = np.zeros((len(cells), len(self.entries)), np.int64)
        farthest = np.zeros_like(nearest)
        for axis in range(cells.shape[1]):
            steps, at = np.unique(cells[:, axis], return_inverse=True)
            from_low = self.entries[:, axis] - self.width * steps[:, None]
            to_high = self.width - 1 - from_low
            nearest += (np.minimum(np.minimum(from_low, to_high), 0) ** 2)[at]
            farthest += (np.maximum(from_low, to_high) ** 2)[at]
        return nearest <= farthest.min(axis=1, keepdims=True)

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        """One row of flags per point, one flag per entry."""
        cells, at = np.unique(points // self.width, axis=0, return_inverse=True)
        names = [cell.tobytes() for cell in cells]
        new = [i for i, name in enumerate(names) if name not in self._cells]
        if len(self._cells) + len(new) > self.remembered:
            self._cells, new = {}, list(range(len(names)))
        if new:
            packed = np.packbits(self._worth_comparing(cells[new]), axis=1)
            self._cells.update((names[i], flags) for i, flags in zip(new, packed, strict=True))
        flags = np.stack([self._cells[name] for name in names])
        return np.unpackbits(flags, axis=1, count=len(self.entries)).astype(bool)[at.ravel()]

    def nearest(self, points: np.ndarray, block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lowest of equally near ones) and the
        squared distance to it, for every point."""
        found, distances = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        for first in range(0, len(points), block):
            part = points[first:first + block]
            row, entry = np.nonzero(self._candidates(part))
            gaps = part[row] - self.entries[entry]
            squares = np.einsum("ij,ij->i", gaps, gaps)
            best = np.minimum.reduceat(squares, np.searchsorted(row, np.arange(len(part))))
            hits = np.flatnonzero(squares == best[row])
            _, lowest = np.unique(row[hits], return_index=True)
            found[first:first + block], distances[first:first + block] = entry[hits[lowest]], best
        return found, distances


def whole_numbers(vectors: DataFrame, vector_col: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or
    holds a null or a value that is not finite."""
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def _searches(codebooks: np.ndarray) -> list[CellSearch]:
    return [CellSearch(entries) for entries in codebooks]


def _cut(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """The parts of vectors of equal length as ``[part, vector, component]``."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def train_codebooks(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                    entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks as ``[part, entry, component]``, learned from all vectors.

    Components become ``floor(scale * x)``.  The vectors with the smallest ids (null
    last, equal ids by vector) are the first entries; each round moves every entry to
    the mean of the parts nearest to it, rounded down, and leaves unused ones.  Only
    sums per entry leave a task.  A vector takes no part if it is null, holds a null
    or a value that is not finite, or differs in length from the first one.  Without
    vectors there are no entries.  Exact while no component exceeds 100,000.
    """
    rows = vectors.select(F.col(id_col).alias("id"), whole_numbers(vectors, vector_col, scale).alias("v")).dropna(subset="v")
    first = rows.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()
    size = len(first[0].v) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    first = [row.v for row in first if len(row.v) == size]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    width = size // parts

    for _ in range(rounds if size else 0):
        def moved(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            searches = _searches(codebooks)
            sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)  # the last column counts
            for batch in filter(len, batches):
                for part, (search, points) in enumerate(zip(searches, _cut(batch.column("v"), parts), strict=True)):
                    nearest, _ = search.nearest(points)
                    np.add.at(sums[part], nearest, np.column_stack([points, np.ones(len(points), np.int64)]))
            part, entry = np.nonzero(sums[:, :, -1])
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, "int32"), "entry": pa.array(entry, "int32"),
                                              "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

        partial = rows.select("v").filter(F.size("v") == size).mapInArrow(moved, "part int, entry int, sums array<long>")
        totals = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums"))
        codebooks = codebooks.copy()
        for row in totals.collect():  # at most one row per entry
            codebooks[row.part, row.entry] = np.array(row.sums[:-1]) // row.sums[-1]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, *, id_col: str = "vec_id", vector_col: str = "embedding",
                   keep: tuple[str, ...] = (), scale: int = 1024) -> DataFrame:
    """One row per vector: its id, the columns ``keep``, ``code`` (one byte per part)
    and ``error``, the squared distance to the vector that the code stands for.

    Vectors that :func:`train_codebooks` leaves out have no code and no row; repeated
    rows are repeated, and other columns are ignored.
    """
    parts, _, width = codebooks.shape
    kept = vectors.select(id_col, *keep, whole_numbers(vectors, vector_col, scale).alias("_v")).filter(
        F.size("_v") == (parts * width or -2))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _searches(codebooks)
        for batch in filter(len, batches):
            found = [search.nearest(points) for search, points in zip(searches, _cut(batch.column("_v"), parts), strict=True)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(sum(distances for _, distances in found))],
                names=[*batch.schema.names[:-1], "code", "error"])

    return kept.mapInArrow(work, f"{fields}, code binary, error long")
