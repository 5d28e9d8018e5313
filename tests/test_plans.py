"""Physical plans: one scan per table, only needed columns read, no Python in the hot path."""

import contextlib
import io
import os

from tablecensus.jobs import catalog, history, listing, loading, profiling
from tablecensus.model import TableSpec
from tablecensus.plans.catalog import build_catalog, row_counts
from tablecensus.sources.tables import ParquetFolder


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it, without shortened metadata."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_catalog_scans_each_table_once_and_reads_only_freshness_columns(spark, data_root):
    folder = ParquetFolder(spark, os.path.join(data_root, "sf0.001"))
    specs = [TableSpec("users", "created_at", "db", 1), TableSpec("users", None, "db", 2), TableSpec("orders", "o_orderdate", "db", 3), TableSpec("users", "created_at", "db", 4)]
    plan = plan_text(build_catalog(spark, specs, folder, "2025-01-01T00:00:00"))
    assert plan.count("FileScan parquet") == 2
    assert "ReadSchema: struct<created_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<o_orderdate:timestamp_ntz>" in plan


def test_row_counts_read_no_columns(spark, data_root):
    folder = ParquetFolder(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(row_counts(spark, ["lineitem", "documents"], folder))
    assert plan.count("ReadSchema: struct<>") == 2


def test_listing_filters_reach_the_scan(spark, data_root):
    plan = plan_text(listing.column_lookup(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(table_schema,public)" in plan and "In(table_name, [products,users])" in plan


def test_no_python_evaluation_in_any_job(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs = [
        catalog.catalog_tables, catalog.catalog_listing, listing.table_discovery, listing.catalog_from_listing,
        history.schema_drift, history.stale_tables, history.emptied_tables, loading.users_contract_violations,
        profiling.column_null_counts, profiling.column_distinct_estimates, profiling.column_min_max,
    ]
    for job in jobs:
        plan = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_latest_records_aggregate_partially_before_the_shuffle(spark, data_root):
    from tablecensus.operators.history import latest_records

    staged = spark.read.parquet(os.path.join(data_root, "sf0.001", "staged_catalog.parquet"))
    plan = plan_text(latest_records(staged))
    assert "partial_max" in plan and "Window" not in plan


def test_freshness_scans_only_tables_with_a_freshness_column(spark):
    from tablecensus.model import TableSpec
    from tablecensus.plans.catalog import column_freshness

    tables = {"a": spark.range(3).selectExpr("id", "timestamp_ntz'2024-01-01' AS ts"), "b": spark.range(5)}
    specs = [TableSpec("a", "ts", "db", 1), TableSpec("b", None, "db", 2), TableSpec("b", "nope", "db", 3)]
    fresh = column_freshness(spark, specs, tables.__getitem__)
    assert plan_text(fresh).count("Range (") == 1
    assert [tuple(r) for r in fresh.collect()] == [(1, "a", "ts", "2024-01-01T00:00:00")]


def test_largest_tables_do_not_read_column_lists(spark, data_root):
    from tablecensus.operators.history import largest_tables

    staged = spark.read.parquet(f"{data_root}/sf0.001/staged_catalog.parquet")
    read = [line for line in plan_text(largest_tables(staged)).splitlines() if "ReadSchema" in line]
    assert read and not any("columns" in line for line in read)


def test_json_array_keeps_the_order_of_many_records(spark, scratch):
    from pyspark.sql.types import StructType

    from tablecensus.plans.staging import read_json_array, write_json_array

    records = spark.range(0, 5000, 1, 7).selectExpr("id", "concat('n\n', id) AS name").orderBy("name")
    path = f"{scratch}/array"
    write_json_array(records, path, ["name", "id"], ["id"])
    got = read_json_array(spark, path, StructType.fromDDL("name string, id long")).collect()
    assert [(r.element_position, r.name, r.id) for r in got] == [(i + 1, f"n\n{i}", i) for i in range(5000)]


def test_a_large_json_array_is_read_in_parallel(spark, scratch):
    from pyspark.sql.types import StructType

    from tablecensus.plans.staging import read_json_array, write_json_array

    path = os.path.join(scratch, "array")
    write_json_array(spark.range(20_000).selectExpr("id", "concat('[', id, '\n]') AS name"), path, ["id", "name"], ["id"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = read_json_array(spark, path, StructType.fromDDL("id long, name string"))
        assert read.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, read.collect())) == [(i + 1, i, f"[{i}\n]") for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
