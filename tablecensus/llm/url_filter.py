"""Verdicts on web addresses: written rules first, then trust that spreads over links.

A rule allows or blocks a host with all its subdomains, or a part of their paths.
Addresses that no rule names are judged by their host.  Hosts are nodes of a
graph: a link from one page to another host is an edge, and so is the step from
a host to the domain it belongs to, in both directions.  Trust starts at hosts
whose pages the rules allow and follows the edges, since good sites seldom link
to bad ones; distrust starts at hosts whose pages they block and follows the
edges backwards, since who links to bad sites is likely bad.  Both are
personalised PageRanks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled, spread_join

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The host of an absolute link in an ``a`` element.
_LINK = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


class UrlRule(NamedTuple):
    """Allow or block addresses: ``place`` is a host and the start of a path, like ``example.org/en/``."""

    place: str
    allow: bool


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty if it is null or has no ``://``."""
    known = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(known, _ADDRESS, 1)), F.regexp_extract(known, _ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``place`` and ``allow`` of the longest rule that fits, else null; of equal
    places, the first rule counts."""
    found = F.lit(None).cast("struct<place:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.place), reverse=True)[::-1]:
        name, slash, start = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        outcome = F.struct(F.lit(rule.place).alias("place"), F.lit(rule.allow).alias("allow"))
        found = F.when(fits, outcome).otherwise(found)
    return found


def host_links(pages: DataFrame, *, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """``(source, target, weight)``: how many pages of a host link to another one.

    Relative links and links within a host are no edges.
    """
    linked = F.array_distinct(F.regexp_extract_all(html_col, F.lit(_LINK), F.lit(1)))
    each = pages.select(F.col(host_col).alias("source"), F.explode(linked).alias("target"))
    return (each.withColumn("target", lower_ascii("target")).filter("source <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def domain_links(hosts: DataFrame, *, host_col: str = "host") -> DataFrame:
    """An edge of weight 1 from every host to the domain one label above it, and
    back, up to domains of two labels.  Texts too long for a host name have none."""
    labels = F.split(host_col, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = (hosts.filter((F.length(host_col) < 254) & (F.size(labels) > 2)).select(F.explode(above).alias("source"))
             .distinct().withColumn("target", F.regexp_replace("source", r"^[^.]*\.", ""))
             .filter(F.col("target").contains(".")))
    back = steps.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return steps.unionByName(back).withColumn("weight", F.lit(1.0))


def spread_over_links(links: DataFrame, seeds: DataFrame, *, follow: float = 0.7, rounds: int = 12) -> DataFrame:
    """Personalised PageRank: ``(host, score)`` for every host that a seed reaches.

    ``seeds`` has ``(host, seed)``.  A host's score is ``1 - follow`` of its own
    seed and ``follow`` of what the hosts linking to it hand on, each dividing its
    score by the weight of its links.  After ``rounds`` steps at most
    ``follow ** rounds`` of all trust is still on its way.
    """
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = settled(spread_join(links, total, "source", spread_by="target")
                     .select("source", "target", (F.col("weight") / F.col("total")).alias("share")))
    start = seeds.select("host", (F.col("seed") * (1 - follow)).alias("score"))
    scores = start
    for step in range(1, rounds + 1):
        handed = spread_join(shares, scores.withColumnRenamed("host", "source"), "source", spread_by="target", ways=8)
        passed = handed.select(F.col("target").alias("host"), (F.col("score") * F.col("share") * follow).alias("score"))
        scores = passed.dropna().unionByName(start).groupBy("host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:  # a lost executor costs four steps at most
            scores = settled(scores)
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], *, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", threshold: float = 0.05) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` (the place of the
    longest rule that fits, else null), ``allow``, and the host's ``trust`` and ``distrust``.

    Without a rule, a page is blocked if its host's distrust exceeds its trust by
    more than ``threshold``.  A host whose pages are all allowed, or all blocked,
    starts with one unit and keeps 0.3 of it.  Hosts that no seed reaches have neither and are allowed,
    as are null addresses and those without a host.  Null and empty pages have no
    links, repeated rows are judged alike and other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    kept = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    judged = kept.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    hosts = settled(judged.filter("host <> ''").groupBy("host").agg(
        F.avg(F.coalesce(F.col("found.allow"), F.lit(False)).cast("double")).alias("good"),
        F.avg(F.coalesce(~F.col("found.allow"), F.lit(False)).cast("double")).alias("bad")))
    links = settled(host_links(kept).unionByName(domain_links(hosts))
                    .groupBy("source", "target").agg(F.sum("weight").alias("weight")))
    # Trust and distrust spread at once, over two copies of the graph that share no node.
    both = links.select(F.concat(F.lit("+"), "source").alias("source"), F.concat(F.lit("+"), "target").alias("target"), "weight").unionByName(
        links.select(F.concat(F.lit("-"), "target").alias("source"), F.concat(F.lit("-"), "source").alias("target"), "weight"))
    seeds = hosts.select(F.inline(F.array(
        F.struct(F.concat(F.lit("+"), "host").alias("host"), F.col("good").alias("seed")),
        F.struct(F.concat(F.lit("-"), "host").alias("host"), F.col("bad").alias("seed"))))).filter("seed > 0")
    of_kind = F.substring("host", 1, 1)
    scored = spread_over_links(both, seeds).groupBy(F.expr("substring(host, 2)").alias("host")).agg(
        F.sum(F.when(of_kind == "+", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(of_kind == "-", F.col("score")).otherwise(0.0)).alias("distrust"))
    by_host = F.coalesce(F.col("distrust") - F.col("trust") <= threshold, F.lit(True))
    return spread_join(judged.drop("html"), scored, "host", spread_by="id").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.place").alias("rule"),
        F.coalesce("found.allow", by_host).alias("allow"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
