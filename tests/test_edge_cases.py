"""Edge cases of profiling, cataloguing and staging, on small tables built here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tablecensus.model import CATALOG_SCHEMA, RECORD_SCHEMA, TableSpec
from tablecensus.operators.profiling import NonTemporalColumnError, profile
from tablecensus.plans.catalog import build_catalog, check_specs, freshness_report
from tablecensus.plans.staging import read_json_array, read_json_lines, write_json_array, write_json_lines
from tablecensus.sources.files import data_files
from tablecensus.sources.tables import MissingTableError

AS_OF = "2025-01-01T00:00:00"
AS_OF_TEXT = "2025-01-01T00:00:00"


def frames(spark, tables):
    return lambda name: tables[name] if name in tables else (_ for _ in ()).throw(MissingTableError(name))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_empty_table_counts_zero_and_falls_back(spark):
    df = spark.createDataFrame([], "id int, ts timestamp")
    r = one(profile(df, "ts", AS_OF, "t"))
    assert (r.row_count, r.last_updated) == (0, AS_OF_TEXT)


def test_all_null_timestamps_fall_back(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None)], "id int, ts timestamp")
    r = one(profile(df, "ts", AS_OF, "t"))
    assert (r.row_count, r.last_updated) == (3, AS_OF_TEXT)


def test_some_null_timestamps_ignore_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, dt.datetime(2024, 1, 15, 10, 30))], "id int, ts timestamp_ntz")
    r = one(profile(df, "ts", AS_OF, "t"))
    assert (r.row_count, r.last_updated) == (2, "2024-01-15T10:30:00")


def test_fraction_is_padded_to_six_digits(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-01-15 10:30:00.12' AS ts")
    assert one(profile(df, "ts", AS_OF)).last_updated == "2024-01-15T10:30:00.120000"


def test_missing_and_wrong_case_columns_fall_back(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, ts timestamp_ntz")
    assert one(profile(df, "nope", AS_OF)).last_updated == AS_OF_TEXT
    assert one(profile(df, "TS", AS_OF)).last_updated == AS_OF_TEXT
    assert one(profile(df, " ts", AS_OF)).last_updated == AS_OF_TEXT


def test_date_column_prints_as_date(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),), (None,)], "d date")
    assert one(profile(df, "d", AS_OF)).last_updated == "2024-01-15"


def test_non_temporal_column_is_rejected_before_running(spark):
    df = spark.createDataFrame([("x",)], "ts string")
    with pytest.raises(NonTemporalColumnError):
        profile(df, "ts", AS_OF, "t")
    with pytest.raises(NonTemporalColumnError):
        build_catalog(spark, [TableSpec("t", "ts", "db", 1)], frames(spark, {"t": df}), AS_OF)


def test_daylight_saving_gap_keeps_the_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS ts")
        assert one(profile(df, "ts", AS_OF)).last_updated == "2024-03-10T02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_large_count_survives_both_staging_layouts(spark, scratch):
    rec = [("db", "t", 2147483648, AS_OF_TEXT, [("a", "LongType()")])]
    df = spark.createDataFrame(rec, RECORD_SCHEMA)
    write_json_lines(df, os.path.join(scratch, "lines"))
    write_json_array(df, os.path.join(scratch, "array"), [f.name for f in RECORD_SCHEMA.fields], ["table_name"])
    assert read_json_lines(spark, os.path.join(scratch, "lines"), RECORD_SCHEMA).first().row_count == 2147483648
    assert read_json_array(spark, os.path.join(scratch, "array"), RECORD_SCHEMA).first().row_count == 2147483648


def test_awkward_names_are_profiled_and_staged_intact(spark, scratch):
    df = spark.createDataFrame([(1, "x", dt.datetime(2024, 5, 1, 8, 0))], "`a.b` int, `two words` string, `é` timestamp_ntz")
    cat = build_catalog(spark, [TableSpec("odd names", "é", "db", 1)], frames(spark, {"odd names": df}), AS_OF)
    path = os.path.join(scratch, "array")
    write_json_array(cat, path, [f.name for f in RECORD_SCHEMA.fields], ["spec_id"])
    back = read_json_array(spark, path, RECORD_SCHEMA).first()
    assert back.table_name == "odd names"
    assert back.last_updated == "2024-05-01T08:00:00"
    assert [c.column_name for c in back.columns] == ["a.b", "two words", "é"]
    with open(os.path.join(path, data_files(spark, path)[0]), encoding="utf-8") as fh:
        assert json.load(fh)[0]["columns"][2]["column_name"] == "é"


def test_missing_table_fails_naming_it_and_writes_nothing(spark, scratch):
    good = spark.createDataFrame([(1,)], "id int")
    specs = [TableSpec("good", None, "db", 1), TableSpec("absent", None, "db", 2)]
    path = os.path.join(scratch, "never")
    with pytest.raises(MissingTableError, match="absent"):
        cat = build_catalog(spark, specs, frames(spark, {"good": good}), AS_OF)
        write_json_lines(cat, path)
    assert not os.path.exists(path)


def test_repeated_specs_give_repeated_records_and_no_specs_an_empty_catalog(spark, scratch):
    t = spark.createDataFrame([(1,), (2,)], "id int")
    cat = build_catalog(spark, [TableSpec("t", None, "db", 1), TableSpec("t", None, "db", 2)], frames(spark, {"t": t}), AS_OF)
    assert sorted((r.spec_id, r.row_count) for r in cat.collect()) == [(1, 2), (2, 2)]
    empty = build_catalog(spark, [], frames(spark, {}), AS_OF)
    assert empty.schema.simpleString() == CATALOG_SCHEMA.simpleString() and empty.count() == 0
    path = os.path.join(scratch, "empty")
    write_json_array(empty, path, [f.name for f in RECORD_SCHEMA.fields], ["spec_id"])
    with open(os.path.join(path, data_files(spark, path)[0])) as fh:
        assert json.load(fh) == []


def test_nested_columns_get_one_descriptor_each(spark):
    df = spark.sql("SELECT named_struct('a', 1) AS s, map('k', 1.0D) AS m, array(1L) AS a")
    cat = build_catalog(spark, [TableSpec("n", None, "db", 1)], frames(spark, {"n": df}), AS_OF).first()
    assert [(c.column_name, c.data_type) for c in cat.columns] == [
        ("s", "StructType([StructField('a', IntegerType(), False)])"),
        ("m", "MapType(StringType(), DoubleType(), False)"),
        ("a", "ArrayType(LongType(), False)"),
    ]


def test_freshness_reasons(spark):
    t = spark.createDataFrame([(1, None)], "id int, ts timestamp_ntz")
    u = spark.createDataFrame([(1, dt.datetime(2024, 2, 2))], "id int, ts timestamp_ntz")
    specs = [
        TableSpec("t", None, "db", 1),
        TableSpec("t", "TS", "db", 2),
        TableSpec("t", "ts", "db", 3),
        TableSpec("u", "ts", "db", 4),
    ]
    got = {r.spec_id: (r.reason, r.last_updated) for r in freshness_report(spark, specs, frames(spark, {"t": t, "u": u}), AS_OF).collect()}
    assert got == {
        1: ("no_column", AS_OF_TEXT),
        2: ("missing_column", AS_OF_TEXT),
        3: ("no_values", AS_OF_TEXT),
        4: ("data", "2024-02-02T00:00:00"),
    }


def test_spec_check_statuses(spark):
    t = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "x")], "id int, ts timestamp_ntz, s string")
    specs = [
        TableSpec("t", "ts", "db", 1),
        TableSpec("t", "TS", "db", 2),
        TableSpec("t", "nope", "db", 3),
        TableSpec("t", "s", "db", 4),
        TableSpec("gone", None, "db", 5),
        TableSpec("t", None, "db", 6),
        TableSpec("t", "ts", "db", 7),
        TableSpec("t", None, "db", 8),
    ]
    got = {r.spec_id: (r.status, r.repeated) for r in check_specs(spark, specs, frames(spark, {"t": t})).collect()}
    assert got == {
        1: ("ok", False),
        2: ("case_mismatch", False),
        3: ("missing_column", False),
        4: ("not_temporal", False),
        5: ("missing_table", False),
        6: ("no_column", False),
        7: ("ok", True),
        8: ("no_column", True),
    }


def test_catalog_counts_repeated_and_null_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None)], "id int, ts timestamp_ntz")
    r = build_catalog(spark, [TableSpec("t", "ts", "db", 1)], frames(spark, {"t": df}), AS_OF).first()
    assert (r.row_count, r.last_updated) == (3, AS_OF_TEXT)


def test_session_zone_instants_print_in_the_session_zone(spark):
    df = spark.sql("SELECT timestamp'2024-06-01 12:00:00' AS ts")
    assert one(profile(df, "ts", AS_OF)).last_updated == "2024-06-01T12:00:00"
    got = one(df.select(F.lit(1).alias("x"), "ts").transform(lambda d: profile(d, "ts", AS_OF)))
    assert got.row_count == 1


def test_drift_keeps_changes_of_records_with_equal_run_and_time(spark):
    import datetime as dt

    from tablecensus.model import STAGED_SCHEMA
    from tablecensus.operators.history import schema_drift

    rows = [(1, dt.datetime(2024, 1, 1), "db", "t", n, "2024-01-01", [("c", kind)]) for n, kind in enumerate("abcd")]
    changes = schema_drift(spark.createDataFrame(rows, STAGED_SCHEMA)).collect()
    assert [r.change for r in changes] == ["retyped"] * 3  # four records, in an order that time does not settle


def test_empty_inputs_of_validation_and_null_counts(spark, scratch):
    from tablecensus.jobs.profiling import column_null_counts
    from tablecensus.jobs.staging import staged_catalog_validation
    from tablecensus.model import STAGED_SCHEMA

    spark.createDataFrame([], STAGED_SCHEMA).write.parquet(f"{scratch}/staged_catalog.parquet")
    spark.createDataFrame([], "spec_id bigint, database_name string, table_name string, timestamp_column string").write.parquet(
        f"{scratch}/table_specs.parquet")
    assert staged_catalog_validation(spark, scratch).collect() == []
    assert column_null_counts(spark, scratch).collect() == []
