"""Join keys and dominant values against plain Python over the same tables."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablecensus.functions.timefmt import iso_literal
from tablecensus.jobs import profiling
from tablecensus.operators.dominant_values import dominant_values
from tablecensus.operators.join_keys import join_key_candidates
from tests.compare import normal, rows_of


def tables_of(folder):
    names = dict.fromkeys(pq.read_table(os.path.join(folder, "table_specs.parquet"))["table_name"].to_pylist())
    return {n: pq.read_table(os.path.join(folder, f"{n}.parquet")) for n in names}


def key_pairs(tables):
    columns = {}
    for table, data in tables.items():
        for field in data.schema:
            kind = "text" if pa.types.is_string(field.type) else "integer" if pa.types.is_integer(field.type) else None
            if kind:
                columns[table, field.name] = kind, data[field.name].to_pylist()
    keys = {c: set(v) for c, (_, v) in columns.items() if v and None not in v and len(set(v)) == len(v)}
    found = []
    for column, (kind, values) in columns.items():
        distinct = set(values) - {None}
        for key, held in keys.items():
            if key != column and columns[key][0] == kind and distinct and 100 * len(distinct & held) >= 95 * len(distinct):
                found.append((*column, *key, len(distinct), len(distinct & held), len(held)))
    return sorted(found)


def frequent(tables):
    found = []
    for table, data in tables.items():
        for position, field in enumerate(data.schema, start=1):
            if pa.types.is_nested(field.type) or pa.types.is_binary(field.type):
                continue
            values = [v for v in data[field.name].to_pylist() if v is not None]
            for value, n in Counter("NaN" if v != v else v + 0.0 if isinstance(v, float) else v for v in values).items():
                if n >= 2 and 100 * n >= 5 * len(data):
                    number = pa.types.is_floating(field.type) or pa.types.is_decimal(field.type)
                    text = str(value).lower() if isinstance(value, bool) else iso_literal(value) if isinstance(value, dt.date) else str(value)
                    found.append((table, position, field.name, None if number else text,
                                  normal(float(value)) if number else None, n, len(data)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_folder_jobs_equal_plain_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    tables = tables_of(folder)
    assert sorted(rows_of(profiling.join_key_candidates(spark, folder).collect())) == key_pairs(tables)
    assert sorted(rows_of(profiling.dominant_values(spark, folder).collect()), key=repr) == frequent(tables)


@pytest.fixture(scope="module")
def made(spark):
    """Made-up tables: keys and references of different widths, near misses, long texts, every kind of value."""
    long = "long text " * 20
    key = [(i, f"k{i}", long + str(i)) for i in range(40)]
    refs = [(i % 40 if i < 390 else 40 + i % 2, f"K{i % 40}", long + str(i % 3), None if i % 2 else "7") for i in range(400)]
    kinds = [(math.nan, decimal.Decimal("1.50"), True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 60), -0.0, [1], b"x", i)
             for i in range(30)] + [(0.5, None, None, None, None, 0.0, None, None, None)] * 2
    return {
        "keys": spark.createDataFrame(key, "`a b` int, code string, `long.text` string"),
        "refs": spark.createDataFrame(refs, "ref bigint, code string, text string, digit string"),
        "kinds": spark.createDataFrame(kinds, "f float, d decimal(10,2), b boolean, day date, at timestamp_ntz, zero double, l array<int>, "
                                              "bin binary, n smallint"),
        "empty": spark.createDataFrame([], "id int, name string"),
    }


def test_made_up_tables(spark, made):
    plain = {name: df.toArrow() for name, df in made.items()}
    pairs = sorted(rows_of(join_key_candidates(spark, made).collect()))
    assert pairs == key_pairs(plain)
    assert ("refs", "ref", "keys", "a b", 42, 40, 40) in pairs and ("refs", "text", "keys", "long.text", 3, 3, 40) in pairs
    assert sorted(rows_of(dominant_values(spark, made).collect()), key=repr) == frequent(plain)
    assert join_key_candidates(spark, {}).collect() == dominant_values(spark, {}).collect() == []
