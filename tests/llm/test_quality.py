import re
from collections import Counter

from tablecensus.llm.quality import BASE_RULES, PROSE_RULES, Rule, quality_cascade
from tests.llm.rows import ODD_TEXTS, documents

REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c a b c a b", "a a a a", "# * | <b> word%%% &", "p q r s p q r"]
    got = {r.doc_id: tuple(r[m] for m in REPORT) for r in quality_cascade(documents(spark, texts), report=REPORT).collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_verdict_does_not_depend_on_the_rule_order(spark):
    prose = " ".join(f"word{i} goes on" for i in range(40))
    docs = documents(spark, [prose, prose.replace(" ", "%% "), "too short", prose.upper().replace("WORD", "WORDS"), "same " * 90])
    rules = BASE_RULES + PROSE_RULES
    kept = [{r.doc_id for r in quality_cascade(docs, order).filter("kept").collect()} for order in (rules, rules[::-1])]
    assert kept == [{0}, {0}]


def test_scripts_without_blanks_are_kept(spark):
    """The texts are made up: numbered runs of characters, not real sentences."""
    runs = {"zh": "今天的天气很好，我们一起去公园散步，然后回家吃饭。", "ja": "きょうはとてもいいてんきですから、こうえんへいきましょう。",
            "th": "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะกัน", "latin": "abcdefghijklmnopqrstuvwxyzabcdef"}
    texts = [" ".join(f"{run}{i}{run}" for i in range(60)) for run in runs.values()]
    failed = {r.doc_id: r.failed_rule for r in quality_cascade(documents(spark, texts)).collect()}
    assert failed == {0: None, 1: None, 2: None, 3: "word_length"}


def test_rules_that_reject_most_for_their_cost_come_first(spark):
    from tablecensus.llm.quality import rule_order

    none, every = Rule("none", "n_words < 0", ("n_words",)), Rule("every", "n_words >= 0", ("n_words",))
    assert [r.name for r in rule_order(documents(spark, ["a b"] * 20), [none, every])] == ["every", "none"]


def test_empty_table(spark):
    assert quality_cascade(documents(spark, ["a"]).limit(0)).collect() == []
