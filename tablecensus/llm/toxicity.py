"""Severity of abusive language by ordinal regression.

Grades are ordered, so one set of word weights serves all of them: a text's
score is compared with one threshold per grade (the cumulative-link, or
proportional-odds, model).  Features are words and beginnings of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled

_EDGES = ".,;:!?\"'()[]{}<>|#*$%&"


def features(text: str | None, shortest: int = 3, longest: int = 6) -> set[str]:
    """Words of a text in lower case without marks around them, and their
    beginnings of ``shortest`` to ``longest`` letters, each once."""
    words = {w.strip(_EDGES) for w in (text or "").lower().split()}
    starts = {f"{w[:n]}-" for w in words for n in range(shortest, min(longest, len(w) - 1) + 1)}
    return (words | starts) - {""}


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` of features and ascending ``thresholds`` between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Chance of each grade above the lowest, or a higher one, per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))

    def score(self, text: str | None) -> float:
        return sum(self.weights[f] for f in features(text) if f in self.weights)


def _fit(rows: list[np.ndarray], grades: np.ndarray, size: int, n_grades: int, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that minimise the mean penalised loss
    (gradient descent with per-parameter step sizes)."""
    index = np.concatenate([*rows, np.empty(0, np.int64)])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    # The model is a set of yes-or-no questions, "at least this grade?", with shared weights.
    above = (grades[:, None] >= np.arange(1, n_grades)[None, :]).astype(float)
    values = np.concatenate([np.zeros(size), np.arange(1.0, n_grades)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        scores = np.bincount(owner, values[index], minlength=len(rows))
        miss = (1 / (1 + np.exp(np.clip(values[None, size:] - scores[:, None], -40, 40))) - above) / max(1, len(rows))
        slope = np.concatenate([
            np.bincount(index, miss.sum(axis=1)[owner], minlength=size) + penalty * values[:size], -miss.sum(axis=0)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[size:] = np.maximum.accumulate(values[size:])
    return values[:size], values[size:]


def train_severity(docs: DataFrame, graded: DataFrame, *, n_grades: int, id_col: str = "doc_id", text_col: str = "text",
                   grade_col: str = "grade", max_labelled: int = 10_000, vocabulary: int = 2000,
                   least_documents: int = 4, penalty: float = 1e-4, steps: int = 500) -> SeverityModel:
    """A model from at most ``max_labelled`` graded documents, chosen by hash.

    ``graded`` holds ``(id, grade)`` with grades from 0; other values and nulls
    are ignored.  The ``vocabulary`` features that most set grades above 0 apart
    are used, each found in at least ``least_documents`` documents.  Where labels
    only tell abusive texts (1) from others (0), abusive ones are graded by how
    many of these features they hold, in equal parts.
    """
    sample = (graded.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
              .filter(F.col("grade").between(0, n_grades - 1)).orderBy(F.xxhash64("id"), "id").limit(max_labelled))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "grade": batch["grade"], "found": [sorted(features(t)) for t in batch["text"]]})

    known = settled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
                    .select("id", "grade", "text")
                    .mapInPandas(listed, f"id {docs.schema[id_col].dataType.simpleString()}, grade int, found array<string>"))
    n = {bool(r.bad): r.n for r in known.groupBy((F.col("grade") > 0).alias("bad")).agg(F.count(F.lit(1)).alias("n")).collect()}
    bad = (F.col("bad") + 0.1) / (n.get(True, 0) + 0.2)
    good = (F.col("good") + 0.1) / (n.get(False, 0) + 0.2)
    chosen = (known.select("grade", F.explode("found").alias("feature")).groupBy("feature")
              .agg(F.count_if(F.col("grade") > 0).alias("bad"), F.count_if(F.col("grade") == 0).alias("good"))
              .filter((F.col("bad") >= least_documents) & (bad > 5 * good))
              .orderBy(F.desc(F.log(bad / good) * bad), "feature").limit(vocabulary))
    names = [r.feature for r in chosen.select("feature").collect()]
    number = {name: i for i, name in enumerate(names)}
    telling = F.array_intersect("found", F.array(*map(F.lit, names)) if names else F.expr("array('')"))
    rows, grades = [], []
    for row in known.select("grade", telling.alias("found")).collect():
        rows.append(np.array([number[f] for f in row.found if f in number], np.int64))
        grades.append(row.grade)
    graded_rows = np.array(grades, np.int64)
    abusive = graded_rows > 0
    if n_grades > 2 and abusive.any() and graded_rows.max() == 1:
        held = np.array([len(r) for r in rows])
        limits = np.quantile(held[abusive], np.arange(1, n_grades - 1) / (n_grades - 1))
        graded_rows[abusive] += np.searchsorted(limits, held[abusive])
    weights, cuts = _fit(rows, graded_rows, len(names), n_grades, penalty, steps)
    return SeverityModel(dict(zip(names, weights.tolist(), strict=True)), cuts)


def grade_severity(docs: DataFrame, model: SeverityModel, *, id_col: str = "doc_id", text_col: str = "text",
                   least_chance: float = 0.3) -> DataFrame:
    """One row per document: its id, ``severity`` (the expected grade) and ``grade``
    (the highest one reached with a chance of at least ``least_chance``).

    Null and empty texts have no features and get the severity of an ordinary
    text.  Repeated rows give repeated results; other columns are ignored.
    """
    kept = docs.select(id_col, text_col)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reached = model.at_least(np.array([model.score(t) for t in batch[text_col]], float))
            yield pd.DataFrame({id_col: batch[id_col], "severity": reached.sum(axis=1), "grade": (reached >= least_chance).sum(axis=1)})

    return kept.mapInPandas(work, f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, severity double, grade int")
