"""Licence notices in texts by diagonal voting.

Every pair of consecutive words of every text meets the same pair in the
licence templates.  A pair that is at word ``i`` of a text and at word ``j`` of
a template votes for the diagonal ``i - j``: a verbatim copy puts all its votes
on one diagonal, and an inserted or missing word moves the rest of them to a
neighbouring one.  Neighbouring diagonals are merged, and the span they cover
counts as a notice if it holds enough of the template and the words that tell
the licence, such as its version, exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecensus.llm.common import words_of

#: What separates words: every ASCII character but letters and digits.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``exact`` templates must stand in a text word for word; in others, words
    marked with ``*`` must follow the word before them as in the template."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)

#: Names of licences with their versions: label, name, version words.
_VERSIONED = (
    ("apache-2.0", "apache *license", "2"),
    ("mpl-1.1", "mozilla *public *license", "1 *1"),
    ("mpl-2.0", "mozilla *public *license", "2"),
    ("gpl-2.0", "gnu *general *public *license", "2"),
    ("gpl-3.0", "gnu *general *public *license", "3"),
    ("lgpl-2.1", "gnu *lesser *general *public *license", "2 *1"),
    ("lgpl-3.0", "gnu *lesser *general *public *license", "3"),
    ("agpl-3.0", "gnu *affero *general *public *license", "3"),
)

#: Short names that tell a licence wherever they stand, without a version if none is given.
_NAMES = (
    ("apache", "apache *license"), ("apache-2.0", "apache *2 *0"), ("mit", "mit *license"), ("mit", "mit *licence"),
    ("mit", "license *identifier *mit"), ("bsd", "bsd *license"), ("bsd", "bsd *2 *clause"), ("bsd", "bsd *3 *clause"),
    ("mpl", "mozilla *public *license"), ("lgpl", "lesser *general *public *license"),
    ("agpl", "affero *general *public *license"), ("gpl-2.0", "gpl *2 *0"), ("gpl-3.0", "gpl *3 *0"),
    ("cc-by-nc", "cc *by *nc"), ("cc-by-sa", "cc *by *sa"), ("cc-by-nd", "cc *by *nd"),
    ("cc-by-nc-sa", "cc *by *nc *sa"), ("cc-by-nc-nd", "cc *by *nc *nd"),
    ("cc-by-nc", "creative *commons *attribution *noncommercial"), ("cc-by-sa", "creative *commons *attribution *sharealike"),
    ("cc-by-nd", "creative *commons *attribution *noderivatives"),
    ("cc-by-nc-sa", "creative *commons *attribution *noncommercial *sharealike"),
    ("cc-by-nc-nd", "creative *commons *attribution *noncommercial *noderivatives"),
)

#: Sentences of the licences and of the notices that they ask for.
_SENTENCES = (
    ("apache-2.0", "licensed under the apache *license version *2 *0"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
                   "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
            "following disclaimer in the documentation and or other materials provided with the distribution"),
    ("gpl-2.0", "licensed under the gnu *general *public *license version *2"),
    ("gpl-3.0", "licensed under the gnu *general *public *license version *3"),
    *((f"{label}-{version}.{minor}", f"you can redistribute it and or modify it under the terms of the gnu {name} *public *license as "
       f"published by the free software foundation either version *{version}{' *1' if minor else ''} of the license or at your "
       "option any later version")
      for label, name, version, minor in (("gpl", "*general", 2, 0), ("gpl", "*general", 3, 0), ("lgpl", "*lesser *general", 2, 1),
                                          ("lgpl", "*lesser *general", 3, 0), ("agpl", "*affero *general", 3, 0))),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-2.0", "subject to the terms of the mozilla *public *license v *2 *0"),
)

NOTICES = (
    *(Template(label, text) for label, text in _SENTENCES + _NAMES),
    *(Template(label, f"{name} {version}") for label, name, number in _VERSIONED
      for version in (f"*version *{number}", f"*v *{number}", f"*v{number}", f"*{number}")),
)


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row per pair of words in a template; as many rows as the templates have words."""
    rows = []
    for number, template in enumerate(templates):
        marked = template.text.split()
        words = [word.lstrip("*") for word in marked]
        fixed = [word.startswith("*") for word in marked[1:]]
        rows += [(number, template.label, template.exact, len(words), sum(fixed), at, fixed[at], *pair)
                 for at, pair in enumerate(zip(words, words[1:], strict=False))]
    pairs = spark.createDataFrame(rows, "template int, label string, exact boolean, size int, n_fixed int, at int, fixed boolean, "
                                        "first string, second string")
    return pairs.withColumn("hash", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, *, id_col: str = "doc_id",
                  text_col: str = "text", drift: int = 2, least_match: float = 0.8) -> DataFrame:
    """One row per document: its id, ``n_words`` and ``notices``, an array of
    (label, exact, first_word, last_word, score) by position.

    Words count from 0 and only A-Z are lower-cased.  A notice may have up to
    ``drift`` words inserted or missing at a time and must hold at least
    ``least_match`` of its template's word pairs, which is its score, and all
    marked ones.  Of notices that are not exact, one inside another is left out,
    so that a versioned name is not reported without its version too.  Null and
    empty texts have no words; rows with one id count as one document.
    """
    lowered = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    listed = docs.select(F.col(id_col).alias("id"), words_of(lowered, NOT_A_WORD).alias("words"))
    pairs = listed.select("id", F.size("words").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, greatest(size(words), 1))").alias("b"))).alias("pos", "pair"))
    pairs = pairs.select("id", "n_words", "pos", F.col("pair.a").alias("a"), F.col("pair.b").alias("b"))
    known = F.broadcast(_template_pairs(docs.sparkSession, templates))
    # A document's first row stays in any case, so that texts without a notice are reported too.
    votes = (pairs.join(known, (F.xxhash64("a", "b") == F.col("hash")) & (F.col("a") == F.col("first"))
                        & (F.col("b") == F.col("second")), "left")
             .filter("template IS NOT NULL OR pos = 0 OR pos IS NULL").repartition("id"))
    diagonals = votes.withColumn("diagonal", F.col("pos") - F.col("at")).groupBy(
        "id", "template", "label", "exact", "size", "n_fixed", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.collect_set("at").alias("places"),
        F.collect_set(F.when(F.col("fixed"), F.col("at"))).alias("fixed_places"), F.min("pos").alias("low"),
        (F.max("pos") + 1).alias("high"))
    by_template = Window.partitionBy("id", "template").orderBy("diagonal")
    # A diagonal that holds a whole template is a notice of its own, so repeated notices stay apart.
    whole = F.size("places") == F.col("size") - 1
    apart = (F.col("exact") | whole | F.coalesce(F.lag(whole).over(by_template), F.lit(True))
             | (F.col("diagonal") - F.lag("diagonal").over(by_template) > drift))
    merged = (diagonals.withColumn("run", F.sum(apart.cast("int")).over(by_template))
              .groupBy("id", "template", "label", "exact", "size", "n_fixed", "run").agg(
        F.max("n_words").alias("n_words"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"),
        F.size(F.array_distinct(F.flatten(F.collect_list("fixed_places")))).alias("matched_fixed"),
        F.min("low").alias("first_word"), F.max("high").alias("last_word")))
    score = F.col("matched") / (F.col("size") - 1)
    verified = F.when(F.col("exact"), score == 1).otherwise(
        (score >= least_match) & (F.col("matched_fixed") == F.col("n_fixed"))
        & (F.col("last_word") - F.col("first_word") < F.col("size") + 2 * drift))
    checked = merged.select("*", score.alias("score"), F.coalesce(verified, F.lit(False)).alias("verified"))
    before = (Window.partitionBy("id", "verified", "exact").orderBy("first_word", F.desc("last_word"), F.desc("score"), "template")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = ~F.col("exact") & (F.max("last_word").over(before) >= F.col("last_word"))
    notice = F.when(F.col("verified") & ~F.coalesce(F.col("inside"), F.lit(False)), F.struct(
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        "label", "exact", "score"))
    return checked.withColumn("inside", inside).groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(notice)).alias("notices")).withColumnRenamed("id", id_col)
