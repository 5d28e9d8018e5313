"""Packing and token files against the tokenizer itself."""

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecensus.llm.packing import cut_lengths, pack_documents
from tablecensus.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from tablecensus.llm.tokens import Encoder
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoder_matches_the_tokenizer(path):
    draw = random.Random(3)
    texts = [*ODD_TEXTS, "<|endoftext|> . x", "a <|endoftext|> b", "a <|endoftext| > b", "<|endoftext|><|endoftext|>", *["".join(draw.choice(" \n\t.,'sab1é% \x1c\u0301²中\x85!") for _ in range(20)) for _ in range(3000)]]
    for remembered in (10, 100_000):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(path, remembered).encode(texts)]
        assert got == plain_ids(path, texts)


def test_packing_keeps_every_id_once(spark, path):
    texts = [*ODD_TEXTS, "a <|endoftext|> b", *[" ".join(f"n{i * j}" for i in range(j * 7)) for j in range(60)]]
    rows = pack_documents(documents(spark, texts).repartition(3), path, capacity=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, ids in enumerate(plain_ids(path, texts)):
        found = sorted(pieces[doc])
        assert [i for _, part, _ in found for i in part] == [*ids, 1]
        assert [s for s, _, _ in found] == [sum(len(p) for _, p, _ in found[:k]) for k in range(len(found))]
        assert {n for _, _, n in found} == {len(ids) + 1}
    filled = [sum(n for _, n in s) for s in sequences.values()]
    for s in sequences.values():
        assert [o for o, _ in sorted(s)] == [sum(n for _, n in sorted(s)[:k]) for k in range(len(s))]
    assert max(filled) <= 256 and sum(filled) > 0.96 * 256 * len(filled)


@pytest.mark.parametrize("length", [1, 16, 17, 1023, 1500, 2048, 2049, 9999])
def test_cut_lengths_add_up(length):
    assert sum(cut_lengths(length, 2048)) == length and max(cut_lengths(length, 2048)) <= 2048


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, dtype=np.uint32).astype("<u4").tobytes()
    for given in (ids, ids[:4], b""):
        assert from_planes(to_planes(given, 64)) == given


def test_token_files_round_trip(spark, path):
    docs = documents(spark, ODD_TEXTS * 3).orderBy("doc_id", ascending=False)
    folder = os.path.join(tempfile.mkdtemp(prefix="token-files-"), "out")
    write_token_files(docs, folder, path, block_ids=50, chunk_ids=200, partitions=4)
    start = 0
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    for r, ids in zip(rows, plain_ids(path, ODD_TEXTS * 3), strict=True):
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids) + 1, [*ids, 2])
        start += r.n_tokens


def test_empty_tables(spark, path):
    none = documents(spark, ["a"]).limit(0)
    assert pack_documents(none, path).collect() == []
    folder = os.path.join(tempfile.mkdtemp(prefix="token-files-"), "out")
    write_token_files(none, folder, path)
    assert read_token_files(spark, folder).collect() == []
