"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint has 64 bits, each decided by the majority of a text's shingle
hashes.  Fingerprints that differ in few bits are linked, and links join into
groups.  The candidates for a link agree in some blocks of bits; tables of
their Hamming distances to fixed reference fingerprints (pivots) then discard
every pair whose distances to any one pivot are further apart than the limit,
since by the triangle inequality the pair itself is too; what is left is
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled
from tablecensus.llm.components import connected_components

#: Reference fingerprints: any fixed set of unrelated ones will do.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, size=16, dtype=np.uint64)


def fingerprint(text: str | None, words_per_shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text, unsigned; zero for a text without words.

    Only A-Z are lower-cased, words are separated by ASCII white space, and a
    text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - k] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, ends[k - 1:].tolist(), strict=True)),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4) -> DataFrame:
    """``(id, fp)`` for every document; ``fp`` is the fingerprint as a signed long."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, words_per_shingle) for t in batch[text_col]], np.uint64)
            yield pd.DataFrame({id_col: batch[id_col], "fp": fps.view(np.int64)})

    kept = docs.select(id_col, text_col)
    return kept.mapInPandas(work, f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, fp long")


def _block_masks(max_bits: int) -> list[int]:
    """Masks of three blocks each, so that any two fingerprints within
    ``max_bits`` agree under at least one: of ``max_bits + 3`` blocks, at most
    ``max_bits`` hold a difference."""
    n = max_bits + 3
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _spanning_links(fps: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect everything connected in one bucket: each fingerprint
    is compared only with those not reached yet."""
    left = np.arange(len(fps))
    frontier: list[int] = []
    while len(left):
        if not frontier:
            frontier, left = [int(left[0])], left[1:]
        at = frontier.pop()
        near = left
        for pivot in range(table.shape[1]):
            near = near[np.abs(table[near, pivot] - table[at, pivot]) <= max_bits]
            if len(near) < 32:
                break
        near = near[np.bitwise_count(fps[near] ^ fps[at]) <= max_bits]
        if len(near):
            yield from ((at, int(x)) for x in near)
            frontier.extend(near.tolist())
            left = np.setdiff1d(left, near, assume_unique=True)


def _bucket_links(bucket: np.ndarray, fps: np.ndarray, max_bits: int, small: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each bucket; equal values of ``bucket`` are neighbours."""
    table = np.stack([np.bitwise_count(fps ^ p) for p in PIVOTS], axis=1).astype(np.int8)
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(bucket)))
    size_of = np.repeat(sizes, sizes)
    first, second = [], []
    for step in range(1, small):
        i = np.flatnonzero((size_of[:-step] <= small) & (bucket[:-step] == bucket[step:])) if len(bucket) > step else []
        if not len(i):
            break
        i = i[np.abs(table[i] - table[i + step]).max(axis=1) <= max_bits]
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        first.append(fps[i])
        second.append(fps[i + step])
    for start, size in zip(starts[sizes > small], sizes[sizes > small], strict=True):
        part = slice(start, start + size)
        found = np.array(list(_spanning_links(fps[part], table[part], max_bits)), np.int64).reshape(-1, 2) + start
        first.append(fps[found[:, 0]])
        second.append(fps[found[:, 1]])
    none = [np.empty(0, np.uint64)]
    return np.concatenate(first or none), np.concatenate(second or none)


def _flips(max_bits: int) -> Column:
    """Every change of up to half of ``max_bits`` bits (rounded up), as an array of masks."""
    reach = -(-max_bits // 2)
    return F.array(*[F.lit(_signed(sum(1 << i for i in c))).cast("long")
                     for n in range(reach + 1) for c in combinations(range(64), n)])


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, bucket_limit: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each
    other, directly or through others; ``distinct`` has each ``fp`` once.

    A bucket of more than ``bucket_limit`` fingerprints is not compared in one
    task.  Its members instead meet at the fingerprints halfway between them,
    an aggregation that Spark spreads over all executors.
    """
    masks = _block_masks(max_bits)
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks]))
                            .alias("mask", "part"))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []  # rows of the last bucket seen, which may go on in the next batch
        n_held, crowded = 0, None

        def links(rows: np.ndarray) -> pd.DataFrame:
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            a, b = _bucket_links(np.cumsum(new), np.ascontiguousarray(rows[:, 2]).view(np.uint64), max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": pd.Series(b.view(np.int64), dtype="Int64")})

        def alone(rows: np.ndarray) -> pd.DataFrame:
            return pd.DataFrame({"a": rows[:, 2], "b": pd.Series([pd.NA] * len(rows), dtype="Int64")})

        for batch in batches:
            rows = batch[["mask", "part", "fp"]].to_numpy(np.int64)
            if crowded is not None:
                same = (rows[:, :2] == crowded).all(axis=1)
                yield alone(rows[same])
                rows = rows[~same]
            if not len(rows):
                continue
            crowded = None
            last = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            if not last.all() or (held and (held[-1][-1, :2] != rows[0, :2]).any()):
                yield links(np.concatenate([*held, rows[~last]])) if held or not last.all() else None
                held, n_held = [], 0
            held.append(rows[last])
            n_held += int(last.sum())
            if n_held > bucket_limit:
                crowded = rows[-1, :2].copy()
                yield alone(np.concatenate(held))
                held, n_held = [], 0
        if held:
            yield links(np.concatenate(held))

    found = settled(keyed.repartition("mask", "part").sortWithinPartitions("mask", "part")
                    .mapInPandas(work, "a long, b long").distinct())
    halfway = (found.filter("b IS NULL").select("a").withColumn("flip", F.explode(_flips(max_bits)))
               .select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("middle"), F.bit_count("flip").alias("flips")))
    # All are linked to the one nearest to the middle, unless both are half of an odd limit, rounded up, away.
    meeting = halfway.groupBy("middle").agg(F.min(F.struct("flips", "a")).alias("nearest"))
    return found.filter("b IS NOT NULL").unionByName(
        halfway.join(meeting, "middle").filter(f"a <> nearest.a AND flips + nearest.flips <= {max_bits}")
        .select("a", F.col("nearest.a").alias("b")))


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4,
                   max_bits: int = 4, bucket_limit: int = 50_000) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group of near-duplicates.

    Null, empty and blank texts have fingerprint zero and form a group like any
    other.  Equal texts meet in one fingerprint before anything is compared, so
    a group of copies of any size costs no pairs.  Repeated rows give repeated
    results; other columns are ignored.
    """
    prints = settled(fingerprints(docs, id_col=id_col, text_col=text_col, words_per_shingle=words_per_shingle)
                     .withColumnRenamed(id_col, "id"))
    distinct = settled(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits, bucket_limit))
    linked = settled(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left"))
    groups = linked.filter("root IS NOT NULL").groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(groups, "root", "left").select(
        "fp", F.coalesce("group_id", "first_id").alias("component_id"))
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
