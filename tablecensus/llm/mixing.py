"""Mixing documents to target domain weights, in DataFrame expressions only.

A document may belong to several domains at once: a classifier trained on a
labelled table gives each document a probability per domain.  Each document
then gets a nonnegative rate, such that the expected tokens of every domain,
summed over all documents at their rates, match the targets as closely as
possible (projected-gradient least squares).
"""

from __future__ import annotations

from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled, words_of


def word_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], *, id_col: str = "doc_id", text_col: str = "text",
                 domain_col: str = "domain", max_labelled: int = 10_000, vocabulary: int = 1000) -> tuple[DataFrame, list[float]]:
    """``(word, weights)`` for the ``vocabulary`` most telling words, and the log
    share of each domain.

    Learned from at most ``max_labelled`` labelled documents, chosen by hash.  A
    word's weight for a domain is the smoothed log chance of a document of that
    domain having it.
    """
    sample = (labelled.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain"))
              .filter(F.col("domain").isin(domains)).orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    known = settled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).join(F.broadcast(sample), "id")
                    .select("domain", F.array_distinct(words_of(F.lower("body"))).alias("words")))
    sizes = {r.domain: r.n for r in known.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    n = [sizes.get(d, 0) for d in domains]
    seen = known.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("domain") == d).alias(f"c{k}") for k, d in enumerate(domains)])
    chances = [(F.col(f"c{k}") + 0.5) / (n[k] + 1.0) for k in range(len(domains))]
    spread = F.greatest(*chances, F.lit(0.0)) - F.least(*chances, F.lit(1.0))
    telling = F.log(F.greatest(*chances, F.lit(0.0)) / F.least(*chances, F.lit(1.0))) * spread
    words = (seen.filter(" + ".join(f"c{k}" for k in range(len(domains))) + " >= 5")
             .select("word", F.array(*[F.log(c) for c in chances]).alias("weights"), telling.alias("telling"))
             .orderBy(F.desc("telling"), "word").limit(vocabulary).drop("telling"))
    return settled(words), [log((x + 0.5) / (total + 0.5 * len(n))) for x in n]


def domain_posteriors(docs: DataFrame, words: DataFrame, priors: list[float], *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, posterior)``: words in the text, and the probability of
    each domain to three decimals.  A text without telling words has the overall shares."""
    listed = docs.select(F.col(id_col).alias("id"), words_of(F.lower(F.col(text_col))).alias("words"))
    # The first row of each document keeps its word count, whether or not that word is telling.
    tokens = listed.select("id", F.size("words").alias("n"), F.posexplode_outer(F.array_distinct("words")).alias("pos", "word"))
    hits = (tokens.join(F.broadcast(words), "word", "left")
            .filter("weights IS NOT NULL OR pos = 0 OR pos IS NULL"))
    sums = hits.groupBy("id").agg(
        F.max("n").cast("long").alias("n_tokens"),
        *[F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)).alias(f"s{k}") for k in range(len(priors))])
    scores = [F.col(f"s{k}") + F.lit(p) for k, p in enumerate(priors)]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    likely = [F.exp(s - top) for s in scores]
    total = sum(likely[1:], likely[0])
    return sums.select("id", "n_tokens", F.array(*[F.round(x / total, 3) for x in likely]).alias("posterior"))


def _rate(posterior: Column, steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given gradient steps from a rate of one; each
    step is projected onto rates of at least ``least``."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(
        F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0),
        lambda rate, step: F.greatest(F.lit(least), rate - F.aggregate(
            F.zip_with(posterior, step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(members: DataFrame, shares: list[float], *, tokens: float | None = None, least: float = 0.0,
              tolerance: float = 1e-3, max_steps: int = 40) -> list[list[float]]:
    """Gradient steps that bring the expected tokens per domain to ``shares`` of
    ``tokens`` in all.

    Minimises the squared misses relative to what each domain holds now.  In
    that scale a step of one never overshoots, and a document's gradient depends
    on its posterior alone, so the fit runs on one row per distinct posterior.
    """
    cells = settled(members.groupBy("posterior").agg(F.sum("n_tokens").alias("n")))
    domains = range(len(shares))
    held = cells.agg(*[F.sum(F.col("n") * F.col("posterior")[k]) for k in domains]).first()
    if tokens is None:
        tokens = max([sum(x or 0.0 for x in held) * (least == 0),
                      *[least * (x or 0.0) / share for x, share in zip(held, shares, strict=True) if share]])
    targets = [share * tokens for share in shares]
    steps: list[list[float]] = []
    for _ in range(max_steps):
        now = cells.select("n", "posterior", _rate(F.col("posterior"), steps, least).alias("rate")).agg(
            *[F.sum(F.col("n") * F.col("rate") * F.col("posterior")[k]) for k in domains]).first()
        misses = [((now[k] or 0.0) - targets[k]) / held[k] if held[k] else 0.0 for k in domains]
        if max(map(abs, misses)) < tolerance:
            break
        steps.append(misses)
    return steps


def _draw(id_col: str) -> Column:
    """A fixed number from 0 to 1 for each id."""
    return F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1e6


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], *, id_col: str = "doc_id",
                   text_col: str = "text", domain_col: str = "domain", tokens: float | None = None,
                   least_rate: float = 0.0, max_labelled: int = 10_000) -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``posterior`` (a map from domain
    to probability), ``rate`` (expected copies) and ``copies`` (the rate rounded up
    or down by a fixed draw per id, so that totals match).

    ``labelled`` holds ``(id, domain)`` for some documents; domains not in
    ``targets``, null domains and unknown ids are ignored.  ``targets`` are
    weights of any sum and ``tokens`` is the wanted total, by default what there is.
    With ``least_rate`` 1 no document is lost: the default total is then the
    smallest that needs no domain thinned, and other domains are repeated.
    A null text counts as empty; rows with one id count as one document.
    """
    domains = list(targets)
    words, priors = word_weights(docs, labelled, domains, id_col=id_col, text_col=text_col, domain_col=domain_col,
                                 max_labelled=max_labelled)
    members = settled(domain_posteriors(docs, words, priors, id_col=id_col, text_col=text_col))
    weight = sum(targets.values())
    steps = fit_rates(members, [targets[d] / weight for d in domains], tokens=tokens, least=least_rate)
    rate = F.round(_rate(F.col("posterior"), steps, least_rate), 6)
    return members.withColumn("rate", rate).select(
        F.col("id").alias(id_col), "n_tokens",
        F.map_from_arrays(F.array(*map(F.lit, domains)), "posterior").alias("posterior"), "rate"
    ).withColumn("copies", (F.floor("rate") + (_draw(id_col) < F.col("rate") - F.floor("rate")).cast("long")).cast("long"))
