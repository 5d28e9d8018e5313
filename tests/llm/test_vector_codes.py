import math

import numpy as np
import pytest

from tablecensus.llm.vector_codes import CellSearch, encode_vectors, train_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, v int, error string"


def all_compared(points, entries):
    squares = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


@pytest.mark.parametrize("width", [1, 7, 64, 5000])
def test_cells_give_the_nearest_of_all_entries(width):
    rng = np.random.default_rng(3)
    entries = rng.integers(-300, 300, (40, 4))
    entries[9] = entries[4]  # equally near entries: the lower number counts
    points = np.concatenate([rng.integers(-400, 400, (500, 4)), np.repeat(entries[:5], 300, axis=0), [[10**5] * 4]])
    search = CellSearch(entries, width, remembered=600)
    for _ in range(2):  # the second time from memory
        found, distances = search.nearest(points, block=256)
        expected, squares = all_compared(points, entries)
        assert (found == expected).all() and (distances == squares).all()


def plain(rows, parts, entries, rounds):
    """The same codes by comparing everything in one place."""
    kept = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    table = np.array([v for _, v in kept]).reshape(len(kept), parts, -1)
    books = table[:entries].copy()
    for step in range(rounds + 1):
        codes = np.stack([all_compared(table[:, p], books[:, p])[0] for p in range(parts)], axis=1)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    books[e, p] = [sum(c) // len(c) for c in table[codes[:, p] == e, p].T.tolist()]
    errors = sum(((table[:, p] - books[codes[:, p], p]) ** 2).sum(axis=1) for p in range(parts))
    return books.transpose(1, 0, 2), sorted((i, bytes(c), int(e)) for (i, _), c, e in zip(kept, codes.tolist(), errors, strict=True))


def test_codes_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(size=(90, 8)) * 0.2]
    rows = [(i, v, i % 3, 1, "x") for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[7], None, 1, None) for i in range(30)]
    rows += [(300, None, 1, 1, ""), (-1, [None] + [0.1] * 7, 1, 1, ""), (-2, [math.nan] * 8, 1, 1, ""), (-3, [math.inf] * 8, 1, 1, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books, coded = plain(rows, 4, 16, 3)
    trained = train_codebooks(df, entries=16, rounds=3)
    assert (trained == books).all()
    got = encode_vectors(df, trained, keep=("label",))
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got.collect()) == coded
    assert got.columns == ["vec_id", "label", "code", "error"]


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, 1, 1, ""), (2, [math.nan] * 8, 1, 1, "")]):
        df = spark.createDataFrame(rows, SCHEMA)
        assert encode_vectors(df, train_codebooks(df)).collect() == []
    mixed = spark.createDataFrame([(1, [0.5] * 8, 1, 1, ""), (2, [0.5] * 4, 1, 1, ""), (None, [0.25] * 8, 1, 1, "")], SCHEMA)
    assert sorted((str(r.vec_id), r.error) for r in encode_vectors(mixed, train_codebooks(mixed)).collect()) == [("1", 0), ("None", 0)]
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(spark.createDataFrame([(1, [0.5] * 6, 1, 1, "")], SCHEMA))
