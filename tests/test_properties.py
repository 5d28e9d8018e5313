"""Properties checked over generated inputs."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import RESERVED_WORDS, is_plain_identifier
from tablecensus.functions.timefmt import iso_literal, iso_text, parse_iso_time
from tablecensus.model import RECORD_SCHEMA
from tablecensus.plans.staging import read_json_array, write_json_array

times = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=1, max_size=60))
def test_iso_text_equals_python_isoformat(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in df.select(iso_text(F.col("t"))).collect()]
    assert got == [v.isoformat() for v in values]
    assert [iso_literal(v) for v in values] == got


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=1, max_size=60))
def test_iso_text_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    back = [r[0] for r in df.select(parse_iso_time(iso_text(F.col("t")))).collect()]
    assert back == values


def test_parse_rejects_impossible_times(spark):
    texts = ["2024-02-30", "2024-01-01T24:00:00", "2024-01-01T10:60:00", "2024-01-01T10:00:60", "2024/01/01", "", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_iso_time(F.col("t"))).collect()] == [None] * len(texts)
    ok = spark.createDataFrame([("2024-02-29 01:02:03.5",)], "t string").select(parse_iso_time(F.col("t"))).first()[0]
    assert ok == dt.datetime(2024, 2, 29, 1, 2, 3, 500000)


names = st.text(alphabet=st.sampled_from(list("abcXYZ_09 .-é")), min_size=1, max_size=8) | st.sampled_from(RESERVED_WORDS)


@settings(max_examples=5, deadline=None)
@given(st.lists(names, min_size=1, max_size=40))
def test_plain_identifiers_match_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    got = [r[0] for r in df.select(is_plain_identifier(F.col("n"))).collect()]
    want = [bool(re.fullmatch(r"[a-z_][a-z0-9_]*", v)) and v not in RESERVED_WORDS for v in values]
    assert got == want


record = st.tuples(
    st.text(min_size=1, max_size=10),
    st.text(min_size=1, max_size=10),
    st.none() | st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.none() | st.text(max_size=12),
    st.lists(st.tuples(st.text(max_size=6), st.text(max_size=6)), max_size=4),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(record, max_size=12))
def test_json_array_round_trip_loses_nothing(spark, tmp_path_factory, records):
    df = spark.createDataFrame(records, RECORD_SCHEMA)
    path = str(tmp_path_factory.mktemp("array") / "a")
    write_json_array(df.withColumn("_k", F.monotonically_increasing_id()), path, [f.name for f in RECORD_SCHEMA.fields], ["_k"])
    back = read_json_array(spark, path, RECORD_SCHEMA).orderBy("element_position").drop("element_position")
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, df.collect())))
