from collections import Counter

import pytest

from tablecensus.llm.spelling import letter_runs, number_prefixes, spelling_variants
from tests.llm.rows import documents

ROOT = ("", [0])


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(occurrences, shortest, least, times):
    n = {w: c for w, c in Counter(w for w in occurrences if w and len(w) >= shortest).items() if c >= least}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def spread(words, times):
    return [w for w, k in zip(words, times, strict=True) for _ in range(k)]


def test_variants_equal_comparing_all_words(spark):
    # Made up: dense neighbourhoods, runs of equal letters, ties, chains of forms, letters beyond ASCII.
    words = ["aaa", "aaaa", "aaaaa", "aba", "abba", "baa", "aab", "abab", "ba", "b", "éaa", "éab", "ÿaa", "cat", "cart", "carts", "cast",
             "zz", "zzz", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499]
    counts = [1, 7, 40, 3, 3, 9, 9, 1, 80, 900, 2, 20, 2, 1, 12, 150, 12, 5, 5, 1, 2, 4]
    occurrences = spread(words, counts) + [None, "", ""]
    df = spark.createDataFrame([(w, 1, "x", 0) for w in occurrences], "word string, n int, id string, before int").repartition(7)
    for shortest, least, times in [(1, 1, 10), (2, 2, 2), (3, 1, 3)]:
        got = spelling_variants(df, shortest=shortest, least=least, times=times)
        assert {r.word: tuple(r[1:]) for r in got.collect()} == plain(occurrences, shortest, least, times)
    assert spelling_variants(df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="twice"):
        spelling_variants(df, times=1)


def test_nodes_are_shared_exactly_by_words_with_one_beginning():
    words = sorted(["ab", "abc", "abd", "b", "ba", "bad", "bade", "bae", "c"])
    (whole, _), cut = number_prefixes(words, ROOT, ROOT, 1), 4
    ends, _ = number_prefixes([words[cut - 1], words[-1]], ROOT, ROOT, 1)
    first, _ = number_prefixes(words[:cut], ROOT, ends[0], 1000)
    second, _ = number_prefixes(words[cut:], ends[0], ends[1], 2000)
    for numbered in (whole, first + second):
        node_of = {}
        for word, nodes in numbered:
            assert len(nodes) == len(word) + 1
            for i, node in enumerate(nodes):
                assert node_of.setdefault(word[:i], node) == node
        assert len(set(node_of.values())) == len(node_of)


def test_letter_runs(spark):
    docs = documents(spark, [None, "", "Straße ÉTÉ x1y", "a×b AB"])
    assert [(r.id, r.word) for r in letter_runs(docs, shortest=3).collect()] == [(2, "straße"), (2, "ÉtÉ"), (3, "a×b")]
