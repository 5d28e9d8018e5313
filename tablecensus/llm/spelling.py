"""Spelling variants: words one insertion, deletion or replacement apart, each with
the far more frequent word that it is most likely a variant of.

The words form two tries, one read forwards and one read backwards.  Every node has
a number, so a pair of numbers (the node of the characters before a position, the
node of those after it) stands for a word with a character skipped, or for a word
cut in two.  Two words are one edit apart exactly if they share such a pair: both
with a character skipped (replaced), or one skipped and the other cut (inserted or
deleted).  The words that share a pair differ in one character only, so a group
can't hold more words than the alphabet has letters, plus one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecensus.llm.common import settled


#: A word and its trie nodes: the numbers of its prefixes, from the empty one to the word.
Numbered = tuple[str, list[int]]
_ROOT: Numbered = ("", [0])


def letter_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shortest: int = 7) -> DataFrame:
    """``(id, word)`` for every run of at least ``shortest`` Latin letters in the texts, as
    often as it occurs, with A to Z in lower case.  Null and empty texts have none."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\u00C0-\u00FF]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def number_prefixes(words: Iterable[str], before: Numbered, after: Numbered, fresh: int) -> tuple[list[Numbered], int]:
    """Each word with its trie nodes, and the first number still free.

    ``words`` ascend between the words ``before`` and ``after``, whose nodes are known;
    nodes that neither has are numbered from ``fresh``.
    """
    found = []
    last, nodes = before
    end, end_nodes = after
    for word in words:
        known = len(commonprefix([last, word]))
        ahead = max(known, len(commonprefix([end, word])))
        new = fresh + len(word) - ahead
        last, nodes = word, nodes[:known + 1] + end_nodes[known + 1:ahead + 1] + list(range(fresh, new))
        fresh = new
        found.append((last, nodes))
    return found, fresh


def _with_nodes(words: DataFrame, text_col: str, nodes_col: str) -> DataFrame:
    """``words`` sorted by ``text_col`` over all partitions, with the trie nodes of each.

    Each partition numbers its own nodes.  Only those of its last word can recur in
    later partitions; these words, one per partition, are numbered beforehand.
    """
    ordered = settled(words.orderBy(text_col).withColumn("_part", F.spark_partition_id()))
    lasts = dict(ordered.groupBy("_part").agg(F.max(text_col)).orderBy("_part").collect())
    numbered, _ = number_prefixes(lasts.values(), _ROOT, _ROOT, 1)
    ends = dict(zip(lasts, numbered, strict=True))
    starts = dict(zip(lasts, [_ROOT, *numbered], strict=False))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, fresh = None, (TaskContext.get().partitionId() + 1) << 40
        for batch in filter(len, batches):
            part = batch.column("_part")[0].as_py()
            found, fresh = number_prefixes(batch.column(text_col).to_pylist(), last or starts[part], ends[part], fresh)
            last = found[-1]
            yield batch.append_column(nodes_col, pa.array([nodes for _, nodes in found], pa.list_(pa.int64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    return ordered.mapInArrow(work, f"{fields}, {nodes_col} array<long>").drop("_part")


def _skips_and_cuts(words: DataFrame) -> DataFrame:
    """``(before, after, kind, id, n)`` for every position of every word: kind 0 is the
    word cut there, 1 and 2 the word without its next character; 2 is the first of equal
    neighbours, as leaving out any of these gives the same word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000).to_pydict()
                before, after, kind, sizes = [], [], [], []
                for text, prefixes, suffixes in zip(part["word"], part["prefixes"], part["suffixes"], strict=True):
                    prefix, suffix = np.array(prefixes), np.array(suffixes)[::-1]
                    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                    before += [prefix, prefix[:-1]]
                    after += [suffix, suffix[1:]]
                    kind += [np.zeros(len(prefix), np.int8), 1 + np.append(True, letters[1:] != letters[:-1]).astype(np.int8)]
                    sizes.append(2 * len(text) + 1)
                if sizes:
                    yield pa.RecordBatch.from_pydict({
                        "before": np.concatenate(before), "after": np.concatenate(after), "kind": np.concatenate(kind),
                        "id": np.repeat(np.array(part["id"]), sizes), "n": np.repeat(np.array(part["n"]), sizes)})

    return words.mapInArrow(work, "before long, after long, kind byte, id long, n long")


def near_words(words: DataFrame) -> DataFrame:
    """For every word with a near one: ``id``, ``n_near`` (how many words are exactly one
    edit away), and ``near_n`` and ``near_id`` of the most frequent of them (of equals,
    the first in code-point order).

    ``words`` has each ``word`` once, not empty, with its number of occurrences ``n``
    and an ``id`` that ascends with the words.
    """
    forwards = _with_nodes(words.select("word", "id", "n"), "word", "prefixes")
    both = _with_nodes(forwards.withColumn("backwards", F.reverse("word")), "backwards", "suffixes")
    groups = _skips_and_cuts(both).groupBy("before", "after").agg(F.collect_list(F.struct("kind", "id", "n")).alias("sharing"))
    # One of a pair is cut where the other skips the first of equal neighbours, or both skip.
    partners = F.expr("""transform(sharing, me -> named_struct('id', me.id, 'near', filter(sharing, other ->
        other.id <> me.id AND (me.kind > 0 AND other.kind > 0 OR me.kind + other.kind = 2 AND me.kind <> other.kind))))""")
    each = groups.filter(F.size("sharing") > 1).select(F.inline(partners)).filter(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda w: F.struct(w["n"].alias("n"), (-w["id"]).alias("id"))))
    return each.select("id", F.size("near").cast("long").alias("count"), best.alias("best")).groupBy("id").agg(
        F.sum("count").alias("n_near"), F.max("best").alias("best")).select(
        "id", "n_near", F.col("best.n").alias("near_n"), (-F.col("best.id")).alias("near_id"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(id, root)``: where each word ends up if its form, that one's form and so on are
    followed.  Every round doubles the steps taken, and no chain is long, since each
    form is several times as frequent as the one before."""
    reached = settled(forms.select("id", F.col("form_id").alias("root")))
    while True:
        further = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        reached = settled(reached.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"))
        if not reached.filter("next IS NOT NULL").take(1):
            return reached.select("id", "root")
        reached = reached.drop("next")


def spelling_variants(words: DataFrame, *, word_col: str = "word", shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """One row per word: ``word``, its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row for every occurrence; only words of at least ``shortest`` code
    points that occur ``least`` times count, ``n`` being how often they do.  ``n_near``
    is the number of words exactly one inserted, deleted or replaced code point away.
    The ``form`` is the most frequent of them (of equals, the first in code-point order)
    if it occurs at least ``times`` as often as the word, else null; ``form_n`` is how
    often.  ``root`` follows forms to the last one; a word without a form is its own root.
    Null words are left out and other columns are ignored.
    """
    if times < 2 or shortest < 1:
        raise ValueError("a form must be at least twice as frequent, and words cannot be empty")
    counted = (words.select(F.col(word_col).alias("word")).filter(F.length("word") >= shortest)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least))
    known = settled(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()))
    near = settled(near_words(known))
    roots = _roots(near.join(known, "id").filter(F.col("near_n") >= times * F.col("n")).select("id", F.col("near_id").alias("form_id")))
    names = known.select(F.col("id").alias("other"), F.col("word").alias("name"))
    found = (near.join(roots, "id", "left")
             .withColumn("form_id", F.when(F.col("root").isNotNull(), F.col("near_id")))
             .join(names.withColumnsRenamed({"other": "form_id", "name": "form"}), "form_id", "left")
             .join(names.withColumnsRenamed({"other": "root", "name": "root_word"}), "root", "left")
             .select("id", "form", "root_word", "n_near", F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n")))
    return known.join(found, "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
