"""Table resolvers, caller-supplied records and the one-call extract-and-stage."""

import datetime as dt
import os

import pytest

from tablecensus.model import TableSpec, records_frame
from tablecensus.plans.staging import extract_and_stage
from tablecensus.sources.files import LatestVersionTables, StagingArea
from tablecensus.sources.tables import CatalogTables, FolderTables, MissingTableError


def test_folder_tables_read_other_formats(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string")
    df.write.json(os.path.join(scratch, "t.json"))
    got = FolderTables(spark, scratch, "json")("t")
    assert sorted(r.id for r in got.collect()) == [1, 2]
    with pytest.raises(MissingTableError, match="nope"):
        FolderTables(spark, scratch, "json")("nope")


def test_catalog_tables_resolve_temp_views(spark):
    spark.createDataFrame([(1,)], "id int").createOrReplaceTempView("tc_view")
    assert CatalogTables(spark)("tc_view").count() == 1
    with pytest.raises(MissingTableError):
        CatalogTables(spark)("tc_missing_view")


def test_records_frame_types_records_and_rejects_nulls(spark):
    rec = {"database_name": "db", "table_name": "t", "row_count": 3, "last_updated": "2024-01-01T00:00:00",
           "columns": [{"column_name": "id", "data_type": "IntegerType()"}]}
    df = records_frame(spark, [rec])
    assert df.first().columns[0].data_type == "IntegerType()"
    with pytest.raises(ValueError, match="row_count"):
        records_frame(spark, [dict(rec, row_count=None)])


def test_extract_and_stage_in_both_layouts_and_versions(spark, scratch):
    t = spark.createDataFrame([(1, dt.datetime(2024, 3, 3))], "id int, ts timestamp_ntz")
    specs = [TableSpec("t", "ts", "db", 7), TableSpec("t", None, "db", 9)]
    resolve = {"t": t}.__getitem__
    root = os.path.join(scratch, "stage")
    first = extract_and_stage(spark, specs, resolve, root, "2025-01-01T00:00:00")
    assert sorted((r.spec_id, r.last_updated) for r in first.collect()) == [(7, "2024-03-03T00:00:00"), (9, "2025-01-01T00:00:00")]
    lines = extract_and_stage(spark, specs, resolve, root, "2025-01-01T00:00:00", layout="lines")
    assert sorted(r.spec_id for r in lines.collect()) == [7, 9]
    assert len([v for v in os.listdir(root) if v.startswith("v-")]) == 2


def test_latest_version_tables(spark, scratch):
    area = StagingArea(spark, os.path.join(scratch, "db", "t"))
    spark.createDataFrame([(1,)], "id int").write.parquet(area.new_version())
    spark.createDataFrame([(1,), (2,)], "id int").write.parquet(area.new_version())
    assert LatestVersionTables(spark, os.path.join(scratch, "db"))("t").count() == 2
    with pytest.raises(MissingTableError):
        LatestVersionTables(spark, os.path.join(scratch, "db"))("u")


def test_jdbc_url_and_table_exists_and_columns_literal(spark):
    from tablecensus.operators.schema import columns_literal
    from tablecensus.sources.jdbc import jdbc_url
    from tablecensus.sources.tables import table_exists

    assert jdbc_url("db.internal", 5432, "metadata_source") == "jdbc:postgresql://db.internal:5432/metadata_source"
    spark.createDataFrame([(1,)], "id int").createOrReplaceTempView("tc_exists")
    assert table_exists(CatalogTables(spark), "tc_exists") and not table_exists(CatalogTables(spark), "tc_absent")
    row = spark.range(1).select(columns_literal([("a.b", "IntegerType()"), ("é", "StringType()")]).alias("c")).first()
    assert [(c.column_name, c.data_type) for c in row.c] == [("a.b", "IntegerType()"), ("é", "StringType()")]
    assert spark.range(1).select(columns_literal([]).alias("c")).first().c == []


def test_continuous_catalog_stream_runs_and_stops(spark, scratch):
    from tablecensus.model import STAGED_SCHEMA
    from tablecensus.sources.files import BatchVersions
    from tablecensus.plans.buckets import read_buckets
    from tablecensus.plans.history import current_schema
    from tablecensus.streaming.catalog_latest import start_latest_catalog_stream

    landing = os.path.join(scratch, "landing")
    rows = [(1, dt.datetime(2024, 1, 1), "db", "t", 5, "2024-01-01T00:00:00", [("id", "LongType()")])]
    spark.createDataFrame(rows, STAGED_SCHEMA).write.parquet(landing)
    query = start_latest_catalog_stream(spark, landing, os.path.join(scratch, "cur"), os.path.join(scratch, "ck"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    latest = BatchVersions(spark, os.path.join(scratch, "cur")).latest()
    assert read_buckets(spark, latest, current_schema()).first().row_count == 5


def test_latest_version_skips_an_interrupted_write(spark, scratch):
    area = StagingArea(spark, os.path.join(scratch, "t"))
    good = area.new_version()
    spark.createDataFrame([(1,)], "id int").write.parquet(good)
    broken = os.path.join(scratch, "t", "v-99999999T999999999999Z-deadbeef")
    os.makedirs(os.path.join(broken, "_temporary"))
    assert area.latest() == good


def test_native_type_names_use_the_recorded_source_type(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from tablecensus.operators.schema import describe_columns

    schema = StructType(
        [
            StructField("id", IntegerType(), metadata={"jdbcClientType": "int4"}),
            StructField("name", StringType(), metadata={"__CHAR_VARCHAR_TYPE_STRING": "varchar(100)"}),
            StructField("note", StringType()),
        ]
    )
    assert describe_columns(schema, "native") == [("id", "int4"), ("name", "varchar(100)"), ("note", "string")]
    assert describe_columns(schema, "sql") == [("id", "int"), ("name", "string"), ("note", "string")]
    with pytest.raises(ValueError):
        describe_columns(schema, "other")


@pytest.mark.parametrize("n", [1, 2, 5, 8])
def test_balanced_union_keeps_every_row(spark, n):
    from tablecensus.plans.union import union_all

    frames = [spark.createDataFrame([(i, f"r{i}")], "id int, s string").select("s", "id") if i % 2 else spark.createDataFrame([(i, f"r{i}")], "id int, s string") for i in range(n)]
    assert sorted(r.id for r in union_all(frames).collect()) == list(range(n))
    with pytest.raises(ValueError):
        union_all([])


def test_specs_from_spark_catalog_propose_freshness_columns(spark):
    from tablecensus.plans.catalog import build_catalog
    from tablecensus.sources.tables import specs_from_spark_catalog

    for name in [t.name for t in spark.catalog.listTables() if t.isTemporary]:
        spark.catalog.dropTempView(name)
    spark.createDataFrame([(1, dt.date(2024, 1, 2), dt.datetime(2024, 5, 6))], "id int, d date, ts timestamp_ntz").createOrReplaceTempView("tc_events")
    spark.createDataFrame([(1, dt.date(2024, 3, 4))], "id int, d date").createOrReplaceTempView("tc_days")
    spark.createDataFrame([(1,)], "id int").createOrReplaceTempView("tc_plain")
    specs = specs_from_spark_catalog(spark, database_name="spark")
    assert [(s.spec_id, s.table_name, s.timestamp_column) for s in specs] == [
        (1, "tc_days", "d"),
        (2, "tc_events", "ts"),
        (3, "tc_plain", None),
    ]
    got = {r.table_name: r.last_updated for r in build_catalog(spark, specs, CatalogTables(spark), "2025-01-01T00:00:00").collect()}
    assert got == {"tc_days": "2024-03-04", "tc_events": "2024-05-06T00:00:00", "tc_plain": "2025-01-01T00:00:00"}
