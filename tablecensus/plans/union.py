"""Union many DataFrames without quadratic planning."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name as a balanced tree of pairs.

    Each union is checked against the plan below it, so a chain of N unions
    costs O(N^2) to plan; pairing halves keeps it near O(N log N), and the
    optimizer flattens the tree into one n-ary union anyway.
    """
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    level = list(frames)
    while len(level) > 1:
        paired = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]
