"""The queries over whole tables against plain Python, on a small copy of the tables
with nulls, repeated rows and repeated keys."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tablecensus.llm import queries
from tests.llm.test_quality import measured
from tests.llm.test_simhash import plain_fingerprint, plain_groups


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(folder):
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"])
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(queries.byte_level_tokenizer())
    return lambda text, end: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def same_rows(got, expected):
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def known_secrets(text):
    """Spans of the plain formats, by start and then kind."""
    formats = [(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, "assign"),
               ("(AKIA[A-Z0-9]+)", 16, "access"), ("([0-9a-f]+)", 32, "hex")]
    spans = [(m.start(), order, kind, m.end()) for order, (pattern, least, kind) in enumerate(formats)
             for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_secrets_found(spark, folder, docs):
    rows = queries.secrets_found(spark, folder).collect()
    expected = []
    for doc_id, text in docs:
        spans = known_secrets(text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        expected.append((doc_id, *(sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")), digest))
    same_rows([r[:5] for r in rows], expected)
    for row in rows:
        starts = [int(span.split(":")[1]) for span in row.spans.split(",") if span]
        assert starts == sorted(starts) and len(starts) >= row.n_assign + row.n_access + row.n_hex


def test_quality_verdicts(spark, folder, docs):
    rows = queries.quality_verdicts(spark, folder).collect()
    expected = []
    for doc_id, text in docs:
        counts = measured(text)
        expected.append((doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    same_rows([r[:7] for r in rows], expected)
    assert not any(r.base_failed and r.kept for r in rows) and {r.kept for r in rows} == {True, False}


def test_license_notices(spark, folder, docs):
    expected = []
    for doc_id, text in docs:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in ((["cc", "by"], "cc-by"), (["general", "public", "license"], "gpl"),
                                                   (["all", "rights", "reserved"], "reserved"))
                  for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    rows = queries.license_notices(spark, folder).collect()
    same_rows([r[:6] for r in rows], expected)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_near_duplicates(spark, folder, docs):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    values = sorted(set(prints.values()))
    group = dict(zip(values, plain_groups(values, lambda a, b: (a ^ b).bit_count() <= 4), strict=True))
    smallest = {}
    for doc_id in sorted(prints, reverse=True):
        smallest[group[prints[doc_id]]] = doc_id
    rows = queries.near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    same_rows(rows, [(d, f"{prints[d]:016x}", smallest[group[prints[d]]]) for d, _ in docs])


def test_token_file_roundtrip(spark, folder, docs, ids):
    expected, start = [], 0
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        coded = ids(text, 2)
        expected.append((doc_id, start, len(coded), zlib.crc32(coded.tobytes())))
        start += len(coded)
    same_rows(queries.token_file_roundtrip(spark, folder).collect(), expected)


def test_packed_sequences(spark, folder, docs, ids):
    whole = {doc_id: ids(text, 1) for doc_id, text in docs}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        coded = whole[row.doc_id]
        assert (row.doc_tokens, row.ids_crc32) == (len(coded), zlib.crc32(coded[row.start:row.start + row.length].tobytes()))
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    ends = {}
    for name, parts in [*pieces.items(), *((("sequence", s), p) for s, p in sequences.items())]:
        ends[name] = 0
        for start, length in sorted(parts):
            assert start == ends[name]
            ends[name] += length
    assert {d: ends[d] for d in pieces} == {d: len(coded) for d, coded in whole.items()}
    assert max(ends["sequence", s] for s in sequences) <= 2048


def test_nearest_vectors(spark, folder):
    table = pq.read_table(os.path.join(folder, "embeddings.parquet"))
    whole = {i: np.floor(256 * np.array(v, float)).astype(int)
             for i, v in zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
             if v is not None and None not in v and np.isfinite(v).all()}
    expected = []
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]
    same_rows(queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect(), expected)


def test_url_verdicts(spark, folder):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    rows = queries.url_verdicts(spark, folder).collect()
    expected = []
    for page_id, url in zip(*(pq.read_table(os.path.join(folder, "pages.parquet"))[c].to_pylist() for c in ("page_id", "url")), strict=True):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        expected.append((page_id, host, path, max(fitting, key=len, default=None)))
    same_rows([r[:4] for r in rows], expected)
    assert all(r.verdict == rules.get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in rows)
