"""Secrets in texts: known formats by pattern, other random strings by comparing
two character models.

One Markov model is trained on random strings, one on ordinary identifiers.
A stretch of a token is taken for a secret when the first explains its characters
so much better than the second that the log-likelihood ratio passes a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Kinds of spans, in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "random")

#: What a token of unknown format may look like: one run of key characters, padded at its end only.
_SHORTEST = 16
#: What each character of a part must bring beyond its ratio's zero, since the best of many parts is high by chance.
_MARGIN = 1.0
_TOKEN = re.compile(rf"[A-Za-z0-9+/_-]{{{_SHORTEST},}}={{0,2}}")

_CHARACTERS = "".join(map(chr, range(33, 127)))
_CODE = np.full(128, len(_CHARACTERS), np.int64)
_CODE[[ord(c) for c in _CHARACTERS]] = np.arange(len(_CHARACTERS))


def _codes(token: str) -> np.ndarray:
    raw = np.frombuffer(token.encode("ascii", "replace"), np.uint8)
    return _CODE[np.minimum(raw, 127)]


def _is_mixed(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


@dataclass(frozen=True)
class CharacterModels:
    """``ratio[a, b]``: log-likelihood ratio of character b following a; the last
    row and column stand for any other character."""

    ratio: np.ndarray
    threshold: float = 12.0

    def random_stretches(self, token: str) -> list[tuple[int, int]]:
        """``(start, end)`` of the parts of a token that are likely random, in order.

        The best stretch has the highest log-likelihood ratio of being random and
        is widened to the separators around it, since a key may begin or end
        like a word.  It counts if it is long enough to tell and not of letters or
        digits alone; what lies before and after it is searched in the same way.
        A token without such a part can still be random as a whole.
        """
        codes = _codes(token)
        ratios = self.ratio[codes[:-1], codes[1:]]
        found, parts = [], [(0, len(token))]
        while parts:
            low, high = parts.pop()
            if high - low < _SHORTEST:
                continue
            sums = np.concatenate(([0.0], np.cumsum(ratios[low:high - 1] - _MARGIN)))
            gains = sums - np.minimum.accumulate(sums)
            last = int(gains.argmax())
            if gains[last] <= self.threshold:
                continue
            start, end = low + int(sums[:last + 1].argmin()), low + last + 1
            while start > low and token[start].isalnum() and token[start - 1].isalnum():
                start -= 1
            while end < high and token[end - 1].isalnum() and token[end].isalnum():
                end += 1
            # A stretch of separators alone holds no secret.
            start = next((i for i in range(start, end) if token[i].isalnum()), start)
            if end - start >= _SHORTEST and _is_mixed(token[start:end]):
                found.append((start, end))
            parts += [(low, start), (end, high)]
        if not found and ratios.sum() > self.threshold and _is_mixed(token):
            found.append((0, len(token)))
        return sorted(found)

    def is_random(self, token: str) -> bool:
        """Whether any part of a token is likely random."""
        return bool(self.random_stretches(token))


def train_models(samples: DataFrame, *, token_col: str = "token", random_col: str = "is_random",
                 max_tokens: int = 20_000, threshold: float = 12.0) -> CharacterModels:
    """Models from labelled tokens: at most ``max_tokens`` different ones of each kind
    are used, chosen by a hash, so that they spread over all samples and stay the same.

    Rows with a null token or label are ignored.  After a character seen little
    in training, the overall shares of characters decide.
    """
    size = len(_CHARACTERS) + 1
    counts = np.zeros((2, size, size))
    kept = samples.select(F.col(token_col).alias("token"), F.col(random_col).cast("boolean").alias("label")).dropna()
    for label in (False, True):
        chosen = kept.filter(F.col("label") == label).distinct().orderBy(F.xxhash64("token"), "token").limit(max_tokens)
        for row in chosen.collect():
            codes = _codes(row.token)
            np.add.at(counts[int(label)], (codes[:-1], codes[1:]), 1)
    alone = counts.sum(axis=1, keepdims=True) + 0.5
    alone /= alone.sum(axis=2, keepdims=True)
    chances = (counts + 5 * alone) / (counts.sum(axis=2, keepdims=True) + 5)
    return CharacterModels(np.log(chances[1]) - np.log(chances[0]), threshold)


def random_samples(documents: DataFrame, *, text_col: str = "text", documents_used: int = 500,
                   words_each: int = 1000) -> DataFrame:
    """Labelled tokens ``(token, is_random)`` made for a corpus.

    Ordinary identifiers are built from up to ``words_each`` words of each of up
    to ``documents_used`` documents, in the usual styles (``snake_case``, ``camelCase``, ``kebab-case``,
    paths, words with a number); random strings are drawn from the alphabets of
    keys: hexadecimal, letters and digits, base 64.
    """
    spark = documents.sparkSession
    listed = F.slice(F.expr(f"regexp_extract_all({text_col}, '[A-Za-z]{{2,}}', 0)"), 1, words_each)
    head = [(r.words,) for r in documents.select(listed.alias("words")).take(documents_used)]
    words = spark.createDataFrame(head, "words array<string>").select(F.posexplode("words").alias("i", "w"))
    other = F.reverse(F.lower("w"))
    number = F.pmod(F.xxhash64("w", "i"), F.lit(2100)).cast("string")
    ordinary = words.select(F.explode(F.array(
        "w", F.concat_ws("_", F.lower("w"), other, F.lower("w")), F.concat_ws("-", F.lower("w"), number, F.lower("w")),
        F.concat(F.lower("w"), F.initcap("w"), F.initcap("w")), F.concat_ws("/", "w", F.lower("w"), number),
        F.concat(F.upper("w"), F.lit("_"), F.upper("w"), number))).alias("token"), F.lit(False).alias("is_random"))
    hexadecimal = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(hexadecimal))
    random = spark.range(6000).select(F.element_at(F.array(
        hexadecimal, F.upper(hexadecimal), base64, F.translate(base64, "+/=", "")), (F.col("id") % 4 + 1).cast("int"))
        .alias("token"), F.lit(True).alias("is_random"))
    return ordinary.unionByName(random)


def secret_spans(text: str | None, models: CharacterModels) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in a text, by start, then kind."""
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    at = 0
    for start, end in [*sorted((a, b) for a, b, _ in found), (len(text), len(text))]:
        for m in _TOKEN.finditer(text, at, max(at, start)):
            if not m[0].isalpha():
                found += [(m.start() + a, m.start() + b, "random") for a, b in models.random_stretches(m[0])]
        at = max(at, end)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, models: CharacterModels, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end)
    by start, then kind; positions count code points and the end is exclusive.

    Null and empty texts have no spans; repeated rows give repeated results and
    other columns are ignored.
    """
    kept = docs.select(id_col, text_col)
    kind = kept.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t, models)] for t in batch[text_col]]
            yield pd.DataFrame({id_col: batch[id_col], "spans": spans})

    return kept.mapInPandas(work, f"`{id_col}` {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def redact_secrets(docs: DataFrame, models: CharacterModels, *, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; overlapping
    secrets become one mark, and texts without secrets stay as they are."""

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in secret_spans(text, models):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn(text_col, cleaned(text_col))
