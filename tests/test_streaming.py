"""Streaming catalog and profile on files appended by the test."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tablecensus.model import STAGED_SCHEMA
from tablecensus.operators.history import merge_latest
from tablecensus.streaming.catalog_latest import maintain_latest_catalog
from tablecensus.streaming.table_profile import late_flags, maintain_table_profile

D = dt.datetime


def append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def rec(run, table, count, at=None):
    return (run, at or D(2024, 1, run), "db", table, count, f"2024-01-{run:02d}T00:00:00", [("id", "LongType()")])


def test_latest_catalog_ignores_late_older_records_and_resumes(spark, scratch):
    landing, current, ckpt = (os.path.join(scratch, p) for p in ("landing", "current", "ckpt"))
    append(spark, [rec(1, "a", 10), rec(1, "b", 1)], STAGED_SCHEMA, landing)
    append(spark, [rec(3, "a", 30), rec(3, "a", 30)], STAGED_SCHEMA, landing)
    first = {r.table_name: r.row_count for r in maintain_latest_catalog(spark, landing, current, ckpt, files_per_batch=1).collect()}
    assert first == {"a": 30, "b": 1}
    # A late record from an older run, an exact repeat, and a newer run for b.
    append(spark, [rec(2, "a", 20), rec(3, "a", 30), rec(4, "b", 4)], STAGED_SCHEMA, landing)
    second = maintain_latest_catalog(spark, landing, current, ckpt, files_per_batch=1)
    assert {r.table_name: (r.run_id, r.row_count) for r in second.collect()} == {"a": (3, 30), "b": (4, 4)}
    everything = spark.read.parquet(landing)
    batch = merge_latest(None, everything).collect()
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, batch))


def test_latest_catalog_breaks_run_ties_by_staged_at(spark, scratch):
    landing = os.path.join(scratch, "landing")
    append(spark, [rec(5, "t", 1, D(2024, 2, 2)), rec(5, "t", 2, D(2024, 2, 1))], STAGED_SCHEMA, landing)
    out = maintain_latest_catalog(spark, landing, os.path.join(scratch, "c"), os.path.join(scratch, "k")).collect()
    assert [(r.run_id, r.row_count) for r in out] == [(5, 1)]


def test_profile_counts_late_rows_across_files_and_restarts(spark, scratch):
    schema = "id bigint, created_at timestamp_ntz"
    landing, state, ckpt = (os.path.join(scratch, p) for p in ("landing", "state", "ckpt"))
    files = [
        [(1, D(2024, 1, 1)), (2, D(2024, 1, 3)), (3, D(2024, 1, 2)), (4, None)],
        [(5, D(2024, 1, 2, 12)), (6, D(2024, 1, 4))],
        [(7, D(2024, 1, 4)), (7, D(2024, 1, 4)), (8, D(2023, 12, 1))],
    ]
    append(spark, files[0], schema, landing)
    append(spark, files[1], schema, landing)
    args = (spark, landing, spark.read.parquet(landing).schema, "created_at", state, ckpt, "2025-01-01T00:00:00", "users", 1)
    mid = maintain_table_profile(*args).first()
    assert (mid.row_count, mid.late_rows) == (6, 2)
    append(spark, files[2], schema, landing)
    end = maintain_table_profile(*args).first()
    flat = [t for f in files for _, t in f]
    seen, late = None, 0
    for t in flat:
        if t is not None:
            late += seen is not None and t < seen
            seen = t if seen is None or t > seen else seen
    assert (end.row_count, end.last_updated, end.late_rows) == (len(flat), "2024-01-04T00:00:00", late)
    again = maintain_table_profile(*args).first()
    assert (again.row_count, again.late_rows) == (end.row_count, end.late_rows)


def test_profile_in_one_batch_equals_file_by_file(spark, scratch):
    schema = "id bigint, created_at timestamp_ntz"
    landing = os.path.join(scratch, "landing")
    files = [[(1, D(2024, 5, 1)), (2, D(2024, 4, 1))], [(3, D(2024, 4, 15)), (4, D(2024, 6, 1))], [(5, D(2024, 5, 30))]]
    for f in files:
        append(spark, f, schema, landing)
    sch = spark.read.parquet(landing).schema
    results = []
    for per_batch in (1, 100):
        run = os.path.join(scratch, f"run{per_batch}")
        r = maintain_table_profile(
            spark, landing, sch, "created_at", os.path.join(run, "s"), os.path.join(run, "k"), "2025-01-01T00:00:00", "t", per_batch
        ).first()
        results.append((r.row_count, r.last_updated, r.late_rows))
    assert results[0] == results[1] == (5, "2024-06-01T00:00:00", 3)


def test_profile_state_keeps_wall_clock_times_in_any_session_zone(spark, scratch):
    schema = "id bigint, created_at timestamp_ntz"
    landing = os.path.join(scratch, "landing")
    append(spark, [(1, D(2024, 3, 10, 2, 30))], schema, landing)
    append(spark, [(2, D(2024, 3, 10, 2, 0))], schema, landing)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        sch = spark.read.parquet(landing).schema
        r = maintain_table_profile(
            spark, landing, sch, "created_at", os.path.join(scratch, "s"), os.path.join(scratch, "k"), "2025-01-01T00:00:00", "t", 1
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.row_count, r.last_updated, r.late_rows) == (2, "2024-03-10T02:30:00", 1)


def test_late_rows_are_found_without_sorting_by_file_path(spark):
    rows = spark.range(9).selectExpr(
        "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, id * 5 % 7) AS t", "timestamp'2024-01-01' AS _file_time",
        "concat('/a/long/path/', id div 3) AS _file_path", "0L AS _block_start")
    flagged = late_flags(rows, "t", F.lit(None).cast("timestamp_ntz"))
    assert flagged.filter("_late").count() == 6  # days 0 5 3, 1 6 4, 2 0 5: all but 0, 5 and 6 at first
    plan = flagged.agg(F.count_if("_late"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_row#" in line]
    assert windows and not any("_file_path" in line for line in windows)
