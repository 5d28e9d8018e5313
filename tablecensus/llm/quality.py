"""Quality rules as a short-circuit cascade, in DataFrame expressions only.

Every rule is a condition on measures of a text.  A bounded sample of the
documents tells how long each rule takes and how many documents it rejects;
the rules then run in the order of rejections per second, and a document that
one rule rejects is not looked at by the later ones.  The order changes the
run time and which reason is named first, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled, words_of


@dataclass(frozen=True)
class Rule:
    """``rejects`` is an SQL condition over measures; ``needs`` names those it reads."""

    name: str
    rejects: str
    needs: tuple[str, ...]


_NO_GAP = r"[^\\x20\\x09-\\x0D]"
_LINES = f"filter(split(body, '\\n'), x -> x RLIKE '{_NO_GAP}')"
#: Characters of scripts that do not separate words by blanks, with their punctuation.
_UNSPACED = "".join(rf"\\p{{Is{x}}}" for x in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + (
    r"\\x{3001}-\\x{30FF}\\x{FF01}-\\x{FFEF}")
_SAME = " AND ".join(f"windows[{{i}}].`{k}` = x.`{k}`" for k in range(3))

#: Measures of a text as SQL over ``body`` (the text, never null), ``words`` (its
#: words) and measures listed before them.
MEASURES: dict[str, str] = {
    "n_words": "CAST(size(words) AS BIGINT)",
    "word_chars": r"CAST(length(regexp_replace(body, '[\\x20\\x09-\\x0D]+', '')) AS BIGINT)",
    # Costly, and of interest only where the runs between blanks are long.
    "n_unspaced": f"""CASE WHEN word_chars > 20 * size(words) THEN
        CAST(length(regexp_replace(body, '[^{_UNSPACED}]+', '')) AS BIGINT) ELSE 0L END""",
    "n_symbols": "CAST(length(regexp_replace(body, '[^#*$%&|<>]+', '')) AS BIGINT)",
    "n_upper": "CAST(length(regexp_replace(body, '[^A-Z]+', '')) AS BIGINT)",
    "lines": _LINES,
    "n_lines": "CAST(size(lines) AS BIGINT)",
    "n_dup_lines": "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)",
    # Three-word windows with their positions, sorted so that equal ones are neighbours.
    "windows": """sort_array(CASE WHEN size(words) > 3 THEN arrays_zip(slice(words, 1, size(words) - 2),
        slice(words, 2, size(words) - 2), slice(words, 3, size(words) - 2), sequence(1, size(words) - 2)) END)""",
    # Each window with an equal neighbour covers three words; a word counts once.
    "n_repeat_words": f"""CASE WHEN windows IS NULL THEN 0L ELSE CAST(size(array_distinct(flatten(transform(
        filter(windows, (x, i) -> (i > 0 AND {_SAME.format(i="i - 1")})
            OR (i < size(windows) - 1 AND {_SAME.format(i="i + 1")})),
        x -> array(x.`3`, x.`3` + 1, x.`3` + 2))))) AS BIGINT) END""",
}

#: Measures that read another measure.
BUILT_ON = {"n_unspaced": "word_chars", "n_lines": "lines", "n_dup_lines": "lines", "n_repeat_words": "windows"}

#: Few words, or more than half of the words in repeated three-word windows.
BASE_RULES = (
    Rule("few_words", "n_words < 50", ("n_words",)),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words", ("n_repeat_words", "n_words")),
)

#: Limits that ordinary prose in any language keeps by a wide margin.
PROSE_RULES = (
    Rule("symbols", "5 * n_symbols > n_words", ("n_symbols", "n_words")),
    # Long words count only where blanks separate words.
    Rule("word_length", "word_chars < 2 * n_words OR (word_chars - n_unspaced > 20 * n_words AND 2 * n_unspaced <= word_chars)",
         ("word_chars", "n_words", "n_unspaced")),
    Rule("repeated_lines", "n_dup_lines > 5 AND 10 * n_dup_lines > 5 * n_lines", ("n_dup_lines", "n_lines")),
    Rule("shouting", "10 * n_upper > 6 * word_chars", ("n_upper", "word_chars")),
)


def _prepared(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    body = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), body.alias("body"), words_of(F.col(text_col)).alias("words"))


def _with_measures(docs: DataFrame, names: Iterable[str], measures: Mapping[str, str], only_if: str = "") -> DataFrame:
    """``docs`` with the named measures, each in a projection of its own so that it
    is computed once; with ``only_if``, null for rows where that does not hold."""
    wanted = dict.fromkeys(x for name in names for x in (BUILT_ON.get(name), name) if x)
    for name in wanted:
        if name not in docs.columns:
            sql = f"CASE WHEN {only_if} THEN {measures[name]} END" if only_if else measures[name]
            docs = docs.withColumn(name, F.expr(sql))
    return docs


def rule_order(docs: DataFrame, rules: Iterable[Rule], *, id_col: str = "doc_id", text_col: str = "text",
               measures: Mapping[str, str] = MEASURES, sample_rows: int = 1000) -> list[Rule]:
    """Rules by rejected documents per second on a sample of about ``sample_rows``
    documents; rules that reject none come last, cheapest first."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = settled(_prepared(docs.sample(min(1.0, sample_rows / total), seed=7), id_col, text_col))
    sample.agg(F.sum(F.size("words"))).collect()
    found = []
    for position, rule in enumerate(rules):
        began = time.perf_counter()
        rejected = _with_measures(sample, rule.needs, measures).agg(F.expr(f"count_if({rule.rejects})")).first()[0]
        cost = time.perf_counter() - began
        found.append((-rejected / cost, cost, position, rule))
    return [rule for *_, rule in sorted(found, key=lambda x: x[:3])]


def quality_cascade(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + PROSE_RULES, *, id_col: str = "doc_id",
                    text_col: str = "text", report: tuple[str, ...] = (), measures: Mapping[str, str] = MEASURES,
                    sample_rows: int = 1000) -> DataFrame:
    """One row per document: its id, the measures in ``report``, ``failed_rule``
    (the first rule that rejected it, else null) and ``kept``.

    Measures in ``report`` are computed for every document; others only for
    documents that no earlier rule has rejected.  A null text counts as empty.
    Other columns of ``docs`` are ignored, repeated rows give repeated results,
    and an empty table gives an empty result.
    """
    ordered = rule_order(docs, rules, id_col=id_col, text_col=text_col, measures=measures, sample_rows=sample_rows)
    judged = _with_measures(_prepared(docs, id_col, text_col), report, measures)
    judged = judged.withColumn("failed_rule", F.lit(None).cast("string"))
    for rule in ordered:
        judged = _with_measures(judged, rule.needs, measures, "failed_rule IS NULL").withColumn(
            "failed_rule", F.expr(f"CASE WHEN failed_rule IS NOT NULL THEN failed_rule WHEN {rule.rejects} THEN '{rule.name}' END"))
    # Kept, since a filter on the verdict would otherwise be pushed below the rules and repeat them.
    return settled(judged.select(id_col, *report, "failed_rule", F.col("failed_rule").isNull().alias("kept")))
