"""Connected components of a link table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled


def _towards_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Each node hands the smallest node it knows to its larger (or smaller) neighbours."""
    if upwards:
        known = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        known = known.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        known = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = known.groupBy("node").agg(F.min(F.least("node", "other")).alias("smallest"))
    passed = known.join(smallest, "node")
    if upwards:
        passed = passed.filter("other > node").select(F.col("other").alias("high"), F.col("smallest").alias("low"))
    else:
        passed = passed.select(F.col("other").alias("high"), F.col("smallest").alias("low")).unionByName(
            smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
    return passed.filter("high <> low").distinct()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, root)`` for every node that has a link; the root is the smallest
    node that can be reached.

    Alternates the large-star and small-star steps, which shorten every path to
    the smallest node without gathering a node's neighbours in one place.  Links
    with a null end and links of a node to itself say nothing and are dropped.
    """
    ends = F.col(left), F.col(right)
    links = settled(links.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"), *ends)
                    .dropna(subset=[left, right]).filter("high <> low").select("high", "low").distinct())

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    before = state(links)
    while before[0]:
        links = settled(_towards_smallest(_towards_smallest(links, upwards=True), upwards=False))
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
