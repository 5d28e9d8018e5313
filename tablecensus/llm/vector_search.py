"""Exact search for the highest inner products with M-trees.

A vector longer by one coordinate, chosen so that all have one length, turns the
highest inner product into the smallest distance.  Distances obey the triangle
inequality, which an M-tree uses: its pages hold entries with a covering radius
and the distance to the parent entry, and from these alone most entries are
ruled out without computing a distance.  The tree is searched best first: the
page that may hold the nearest vector comes next, until no page can improve the
result.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.llm.common import settled


@dataclass
class _Node:
    """A page: its entries' distances to the page's own centre and their covering
    radii.  An inner page has their centres and the pages below; the entries of a leaf
    are the tree's rows from ``first`` on."""

    to_parent: np.ndarray
    radii: np.ndarray
    centres: np.ndarray | None = None
    below: list[_Node] | None = None
    first: int = 0


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = points - centre
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


def _narrow(whole: np.ndarray) -> np.ndarray:
    """The same integers in the smallest type that holds them."""
    for kind in (np.int16, np.int32):
        limits = np.iinfo(kind)
        if not whole.size or (whole.min() >= limits.min and whole.max() <= limits.max):
            return whole.astype(kind)
    return whole


class MTree:
    """An M-tree over integer vectors, built at once by splitting pages around
    centres that lie far apart.  Rows are put in the order of the leaves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, page: int = 1024):
        self.page = page
        self._hold(vectors.astype(np.int64), ids)
        self.centre = self._points.mean(axis=0) if len(ids) else None
        order: list[np.ndarray] = []
        self.root = self._build(np.arange(len(ids)), self.centre, order) if len(ids) else None
        if order:
            rows = np.concatenate(order)
            self._hold(self.vectors[rows], ids[rows])

    def _hold(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.ids = vectors, ids
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = int(squares.max()) if len(squares) else 0
        self._points = np.column_stack([vectors.astype(float), np.sqrt(self.longest - squares)])

    def to_bytes(self) -> bytes:
        """The tree without what follows from its vectors."""
        return pickle.dumps((self.page, _narrow(self.vectors), self.ids, self.centre, self.root), protocol=5)

    @classmethod
    def from_bytes(cls, stored: bytes) -> MTree:
        """The tree that :meth:`to_bytes` was called on."""
        tree = cls.__new__(cls)
        tree.page, vectors, ids, tree.centre, tree.root = pickle.loads(stored)
        tree._hold(vectors.astype(np.int64), ids)
        return tree

    def _leaf(self, rows: np.ndarray, parent: np.ndarray, order: list[np.ndarray]) -> _Node:
        first = sum(map(len, order))
        order.append(rows)
        return _Node(_distances(self._points[rows], parent), np.zeros(len(rows)), first=first)

    def _build(self, rows: np.ndarray, parent: np.ndarray, order: list[np.ndarray]) -> _Node:
        if len(rows) <= self.page:
            return self._leaf(rows, parent, order)
        points = self._points[rows]
        fan = min(self.page, -(-len(rows) // (self.page // 2)))
        chosen = [0]
        nearest = _distances(points, points[0])
        owner = np.zeros(len(rows), np.int64)
        while len(chosen) < fan:
            far = int(nearest.argmax())
            if nearest[far] == 0:
                break
            away = _distances(points, points[far])
            owner[away < nearest] = len(chosen)
            nearest = np.minimum(nearest, away)
            chosen.append(far)
        if len(chosen) == 1:  # equal vectors, however many, share one page
            return self._leaf(rows, parent, order)
        centres = points[chosen]
        groups = [np.flatnonzero(owner == k) for k in range(len(chosen))]
        return _Node(_distances(centres, parent), np.array([nearest[g].max() for g in groups]), centres,
                     [self._build(rows[g], c, order) for g, c in zip(groups, centres, strict=True)])

    def search(self, query: np.ndarray, k: int, own_id: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` highest ``(score, -id)`` among vectors other than ``own_id``, best first.

        The query and the tree's vectors may differ in length; what one lacks counts as zeros.
        """
        if self.root is None:
            return []
        query = query[:self.vectors.shape[1]].astype(np.int64)
        query = np.pad(query, (0, self.vectors.shape[1] - len(query)))
        point = np.append(query.astype(float), 0.0)
        slack = 1e-6 * (1.0 + np.sqrt(float(query @ query) + self.longest))  # for rounding
        best: list[tuple[int, int]] = []
        limit = np.inf
        pages: list[tuple[float, int, _Node, float]] = [(0.0, 0, self.root, float(
            _distances(self.centre[None], point)[0]))]
        # Whole numbers below 2**53 are exact as floats, which multiply much faster.
        exact = (query @ query) * float(self.longest) < 2.0**104
        count = 0
        while pages:
            bound, _, node, to_centre = heapq.heappop(pages)
            if bound > limit + slack:
                break
            near = np.flatnonzero(np.abs(to_centre - node.to_parent) - node.radii <= limit + slack)
            if node.below is None:
                leaf = slice(node.first, node.first + len(node.to_parent))
                if not exact:
                    scores = self.vectors[leaf][near] @ query
                elif 4 * len(near) < len(node.to_parent):
                    scores = (self._points[leaf][near] @ point).astype(np.int64)
                else:  # copying most of a page would take longer than scoring all of it
                    scores = (self._points[leaf] @ point)[near].astype(np.int64)
                ids = self.ids[leaf][near]
                if own_id is not None:
                    others = ids != own_id
                    scores, ids = scores[others], ids[others]
                if len(ids) > k:  # lower scores than the k best cannot count
                    fine = scores >= max(np.partition(scores, -k)[-k], best[0][0] if len(best) == k else -np.inf)
                    scores, ids = scores[fine], ids[fine]
                for score, i in zip(scores.tolist(), ids.tolist(), strict=True):
                    if len(best) < k:
                        heapq.heappush(best, (score, -i))
                    elif (score, -i) > best[0]:
                        heapq.heapreplace(best, (score, -i))
                if len(best) == k:
                    limit = np.sqrt(max(0.0, float(query @ query) + self.longest - 2 * best[0][0]))
                continue
            away = _distances(node.centres[near], point)
            for distance, entry in zip(away.tolist(), near.tolist(), strict=True):
                lowest = max(0.0, distance - node.radii[entry])
                if lowest <= limit + slack:
                    count += 1
                    heapq.heappush(pages, (lowest, count, node.below[entry], distance))
        return sorted(best, reverse=True)


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    filled = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for i, v in enumerate(vectors):
        filled[i, :len(v)] = v
    return filled


def top_inner_products(vectors: DataFrame, queries: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, scale: int = 256, tree_rows: int = 32_768, query_rows: int = 16_384) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id``, ``rank`` from 1,
    the id and ``score``.

    Components become ``floor(scale * x)`` and a score is their integer inner
    product; ties go to the smaller id, and a query never finds its own id.  Rows
    whose vector is null, or holds a null or a value that is not finite, take no
    part, nor do rows without an id.  Shorter vectors count as if filled up with
    zeros.  Every row of a repeated id can be found, and every query row has its own
    ``k`` results.

    Every block of about ``tree_rows`` vectors gets a tree, built once and kept in the
    shared checkpoint folder.  Each block of about ``query_rows`` queries is searched in
    every tree; only the best ``k`` of a tree go on.
    """
    def whole(df: DataFrame) -> DataFrame:
        fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        kept = df.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & fine).select(
            F.col(id_col).alias("id"),
            F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")).alias("v"))
        # Numbered once settled, so that a repeated task numbers its rows alike.
        return settled(kept).withColumn("row", F.monotonically_increasing_id())

    rows, asked = whole(vectors), whole(queries)
    n_trees = max(1, -(-rows.count() // tree_rows))
    n_blocks = max(1, -(-asked.count() // query_rows))

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>")).alias(name)

    def build(members: pd.DataFrame) -> pd.DataFrame:
        tree = MTree(_matrix(members["v"]), members["id"].to_numpy())
        return pd.DataFrame({"tree": members["tree"].iloc[:1], "stored": [tree.to_bytes()]})

    trees = settled(rows.withColumn("tree", F.pmod("row", F.lit(n_trees))).groupBy("tree")
                    .applyInPandas(build, "tree long, stored binary"))
    blocks = asked.select("id", "v", "row", F.pmod("row", F.lit(n_blocks)).alias("block"), every("tree", n_trees))

    def search(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for tree in map(MTree.from_bytes, stored["stored"]):
            for row, query_id, query in zip(wanted["row"].tolist(), wanted["id"].tolist(), _matrix(wanted["v"]), strict=True):
                found += [(row, query_id, -i, score) for score, i in tree.search(query, k, query_id)]
        return pd.DataFrame(found, columns=["row", "query_id", "id", "score"]).astype("int64")

    met = trees.select("tree", "stored", every("block", n_blocks)).groupBy("tree", "block")
    candidates = met.cogroup(blocks.groupBy("tree", "block")).applyInPandas(search, "row long, query_id long, id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (candidates.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
