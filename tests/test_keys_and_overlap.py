"""Keys and shared rows of tables against plain Python.  All tables are made up."""

import os
import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablecensus.jobs import profiling
from tablecensus.operators import table_keys as key_search
from tablecensus.operators.table_keys import table_keys
from tablecensus.operators.table_overlap import overlapping_tables, row_hashes
from tablecensus.plans.union import union_all


def keys_of(data, width):
    rows = list({repr(r): r for r in zip(*[c.to_pylist() for c in data.columns], strict=True)}.values())
    names = data.column_names
    usable = [i for i, f in enumerate(data.schema) if not (pa.types.is_nested(f.type) or pa.types.is_floating(f.type) or pa.types.is_binary(f.type))
              and rows and all(r[i] is not None for r in rows)]
    found = []
    for size in range(1, width + 1):
        for part in combinations(usable, size):
            if not any(set(k) <= set(part) for k in found) and len({tuple(r[i] for i in part) for r in rows}) == len(rows):
                found.append(part)
    return sorted([names[i] for i in part] for part in found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_keys_of_the_named_tables(spark, data_root, scale):
    got = {}
    for r in profiling.table_keys(spark, os.path.join(data_root, scale)).collect():
        got.setdefault(r.table_name, []).append(r.key_columns)
    names = pq.read_table(os.path.join(data_root, scale, "table_specs.parquet"))["table_name"].to_pylist()
    plain = {n: keys_of(pq.read_table(os.path.join(data_root, scale, f"{n}.parquet")), 3) for n in set(names)}
    assert {n: sorted(k) for n, k in got.items()} == {n: k for n, k in plain.items() if k}


def test_keys_of_made_up_tables(spark):
    rows = [(i // 30, i % 30 // 5, i % 5, f"t{i % 7}", i / 7, {"k": i}) for i in range(150)]
    frames = {
        "parts": spark.createDataFrame(rows + rows[:40], "`a.b` int, b int, c int, t string, f double, m map<string,int>"),
        "gaps": spark.createDataFrame([(1, None), (2, 1), (3, 1)], "id int, part int").select("part", "id"),
        "almost": spark.range(5000).selectExpr("id", "if(id = 7, 8, id) AS nearly", "id % 2 AS odd"),
        "empty": spark.createDataFrame([], "id int"), "nested": spark.createDataFrame([([1],)], "l array<int>"),
    }
    got = sorted((r.table_name, r.key_columns) for r in table_keys(spark, frames).collect())
    assert got == sorted((name, key) for name, df in frames.items() for key in keys_of(df.toArrow(), 3))
    assert ("almost", ["nearly", "odd"]) in got and ("parts", ["a.b", "b", "c"]) in got and ("gaps", ["id"]) in got
    assert table_keys(spark, {}).collect() == []


def test_only_keys_and_rare_repeats_are_searched_in_full(spark, monkeypatch):
    full, search = [], key_search._shared

    def watched(frames, wanted, one_in=1):
        full.extend(wanted if one_in == 1 else [])
        return search(frames, wanted, one_in)

    monkeypatch.setattr(key_search, "_shared", watched)
    frames = {"large": spark.range(300_000).selectExpr("id", "id - id % 20 + least(id % 20, 18) AS often", "if(id = 7, 8, id) AS once")}
    assert [r.key_columns for r in table_keys(spark, frames, 1).collect()] == [["id"]]
    assert full == [("large", ("id",)), ("large", ("once",))]


def test_overlap_is_exact_for_small_tables_and_close_for_large_ones(spark):
    draw = random.Random(2)
    sets = {f"t{i}": set(draw.sample(range(900 + 300 * i), 400 + 300 * i)) for i in range(5)} | {"other": set(range(10_000, 10_050))}
    frames = [row_hashes(spark.createDataFrame([(x, None if x % 3 else "v") for x in [*held, *list(held)[:50]]], "x int, y string"), name)
              for name, held in sets.items()]
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b]}
    rows = union_all(frames)
    assert {(r.table_name, r.other_table): r.overlap for r in overlapping_tables(rows).collect()} == pytest.approx(exact)
    large = union_all([row_hashes(spark.range(a, b), n) for n, a, b in (("a", 0, 400_000), ("b", 300_000, 900_000), ("c", 880_000, 890_000))])
    got = {(r.table_name, r.other_table): r.overlap for r in overlapping_tables(large, sample=8192).collect()}
    assert got == pytest.approx({("a", "b"): 1 / 9, ("b", "c"): 1 / 60}, rel=0.2)
    assert overlapping_tables(rows.limit(0)).collect() == []
