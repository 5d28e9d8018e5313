import random
import re

import numpy as np
import pytest
import xxhash

from tablecensus.llm.components import connected_components
from tablecensus.llm.simhash import fingerprint, fingerprint_links, simhash_groups
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, near):
    """Smallest reachable position for each value."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_match_a_plain_count():
    for text in ODD_TEXTS:
        assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [3, 4])
def test_links_connect_exactly_what_is_within_reach(spark, max_bits):
    draw = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(12):
        seed = draw.getrandbits(64)
        for _ in range(draw.choice([1, 3, 30])):
            value = seed
            for bit in draw.sample(range(64), draw.randint(0, 6)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    expected = plain_groups(values, lambda a, b: (a ^ b).bit_count() <= max_bits)
    signed = [int(v) for v in np.array(values, np.uint64).view(np.int64)]
    table = spark.createDataFrame([(v,) for v in signed], "fp long")
    for limit in (50_000, 4):  # with all buckets compared, and with most of them meeting halfway
        roots = {r.node: r.root for r in connected_components(fingerprint_links(table, max_bits, bucket_limit=limit)).collect()}
        got = [roots.get(v, v) for v in signed]
        assert [got.index(g) for g in got] == [expected.index(g) for g in expected]


def test_groups_hold_copies_and_take_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = documents(spark, [*ODD_TEXTS, text, text + " tail", text.upper()], first_id=10)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in [*ODD_TEXTS, text, text + " tail", text.upper()]]
    groups = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert got == {10 + i: (f"{p:016x}", 10 + g) for i, (p, g) in enumerate(zip(prints, groups, strict=True))}


def test_components_of_a_long_chain_and_an_empty_table(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (7, None)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(chain).collect()} == {(i, 0) for i in range(61)}
    assert connected_components(chain.limit(0)).collect() == []
    assert simhash_groups(documents(spark, ["a"]).limit(0)).collect() == []
