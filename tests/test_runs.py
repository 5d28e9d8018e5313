"""Multi-step runs: batched resume, history append, staging layout, credentials."""

import datetime as dt
import json
import os

import pytest

from tablecensus.model import RECORD_SCHEMA, STAGED_SCHEMA, TableSpec
from tablecensus.plans.batched import as_of_of_run, catalog_in_batches, specs_left
from tablecensus.plans.catalog import build_catalog
from tablecensus.plans.history import append_run
from tablecensus.plans.staging import write_json_array
from tablecensus.sources.files import data_files
from tablecensus.sources.jdbc import JdbcSource, Partitioning

AS_OF = "2025-01-01T00:00:00"


def small_tables(spark):
    tables = {f"t{i}": spark.createDataFrame([(j, dt.datetime(2024, 1, 1 + j)) for j in range(i + 1)], "id int, ts timestamp_ntz") for i in range(7)}
    return tables, (lambda name: tables[name])


def test_batched_run_resumes_and_ends_with_the_one_pass_result(spark, scratch):
    tables, resolve = small_tables(spark)
    specs = [TableSpec(f"t{i % 7}", "ts" if i % 2 else None, "db", i + 1) for i in range(12)]
    run = os.path.join(scratch, "run")
    first = catalog_in_batches(spark, specs, resolve, run, AS_OF, batch_size=5, max_batches=1)
    assert first.count() == 5 and specs_left(spark, specs, run) == 7
    final = catalog_in_batches(spark, specs, resolve, run, "2030-06-06T00:00:00", batch_size=5)
    assert as_of_of_run(spark, run) == AS_OF
    one_pass = build_catalog(spark, specs, resolve, AS_OF)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, one_pass.collect()))
    again = catalog_in_batches(spark, specs, resolve, run, AS_OF, batch_size=5)
    assert again.count() == 12


def test_history_append_adds_one_new_run_once(spark, scratch):
    history = os.path.join(scratch, "history")
    old = spark.createDataFrame(
        [(3, dt.datetime(2024, 12, 1), "db", "t0", 5, "2024-11-30T00:00:00", [("id", "IntegerType()")])], STAGED_SCHEMA
    )
    old.write.parquet(history)
    _, resolve = small_tables(spark)
    catalog = build_catalog(spark, [TableSpec("t1", "ts", "db", 1), TableSpec("t2", None, "db", 2)], resolve, AS_OF)
    added = append_run(spark, history, catalog, AS_OF)
    assert sorted((r.run_id, r.table_name, r.staged_at) for r in added.collect()) == [
        (4, "t1", dt.datetime(2025, 1, 1)),
        (4, "t2", dt.datetime(2025, 1, 1)),
    ]
    append_run(spark, history, catalog, AS_OF)
    assert spark.read.parquet(history).count() == 3


def test_json_array_keys_keep_their_order(spark, scratch):
    rec = spark.createDataFrame([("db", "t", None, None, [])], RECORD_SCHEMA)
    path = os.path.join(scratch, "a")
    write_json_array(rec, path, [f.name for f in RECORD_SCHEMA.fields], ["table_name"])
    with open(os.path.join(path, data_files(spark, path)[0])) as fh:
        parsed = json.load(fh)
    assert list(parsed[0]) == ["database_name", "table_name", "row_count", "last_updated", "columns"]
    assert parsed[0]["row_count"] is None and parsed[0]["columns"] == []


def test_credentials_never_reach_sql_or_repr():
    # A made-up password for the test.
    src = JdbcSource("jdbc:postgresql://db.invalid:5432/meta", {"user": "u", "password": "s3cr3t-made-up"}, schema="public")
    texts = [repr(src), src.profile_sql("users", "created_at"), src.listing_sql(["users"]), src.qualified("users")]
    assert all("s3cr3t-made-up" not in t for t in texts)
    assert src.profile_sql("we\"ird", "ts") == 'SELECT COUNT(*) AS row_count, MAX("ts") AS latest FROM "public"."we""ird"'
    assert Partitioning("id", 1, 100, 4).options() == {
        "partitionColumn": '"id"',
        "lowerBound": "1",
        "upperBound": "100",
        "numPartitions": "4",
    }


def test_listing_sql_quotes_literals():
    src = JdbcSource("jdbc:postgresql://h:1/d", schema="o'hara")
    assert "table_schema = 'o''hara'" in src.listing_sql()
    assert "table_name IN ('a''b')" in src.listing_sql(["a'b"])


@pytest.mark.parametrize("size", [1, 3])
def test_batch_size_one_and_three_agree(spark, scratch, size):
    _, resolve = small_tables(spark)
    specs = [TableSpec(f"t{i}", "ts", "db", i + 1) for i in range(4)]
    got = catalog_in_batches(spark, specs, resolve, os.path.join(scratch, f"r{size}"), AS_OF, batch_size=size)
    assert sorted(r.spec_id for r in got.collect()) == [1, 2, 3, 4]


def test_current_catalog_upsert_keeps_newer_records_and_is_idempotent(spark, scratch):
    from tablecensus.plans.history import upsert_current_catalog

    def rec(run, table, count):
        return (run, dt.datetime(2024, 1, run), "db", table, count, "2024-01-01T00:00:00", [("id", "LongType()")])

    root = os.path.join(scratch, "current")
    first = upsert_current_catalog(spark, spark.createDataFrame([rec(2, "a", 20), rec(1, "b", 1)], STAGED_SCHEMA), root)
    assert {r.table_name: r.row_count for r in first.collect()} == {"a": 20, "b": 1}
    older = spark.createDataFrame([rec(1, "a", 10), rec(3, "b", 3)], STAGED_SCHEMA)
    second = {r.table_name: r.row_count for r in upsert_current_catalog(spark, older, root).collect()}
    assert second == {"a": 20, "b": 3}
    again = {r.table_name: r.row_count for r in upsert_current_catalog(spark, older, root).collect()}
    assert again == second


def test_staging_jobs_replace_the_previous_version(spark, data_root, scratch):
    from tablecensus.jobs.staging import staged_json_array, staged_json_lines

    folder = os.path.join(data_root, "sf0.001")
    for job in (staged_json_lines, staged_json_array):
        root = os.path.join(scratch, job.__name__)
        a = job(spark, folder, stage_root=root).count()
        b = job(spark, folder, "2026-01-01T00:00:00", stage_root=root)
        assert b.count() == a
        assert len([v for v in os.listdir(root) if v.startswith("v-")]) == 2
        assert "2026-01-01T00:00:00" in {r.last_updated for r in b.collect()}


def test_previous_records_link_across_partitions_for_a_hot_table(spark):
    from tablecensus.operators.history import row_count_growth

    # Made-up staged history: one table holds most records, so it spans partitions.
    rows = [(r, dt.datetime(2024, 1, 1) + dt.timedelta(hours=r), "db", "hot", r * 3 % 7, "x", ()) for r in range(1, 3001)]
    rows += [(r, dt.datetime(2024, 1, 1), "db", f"t{r % 5}", r, "x", ()) for r in range(1, 41)]
    rows += [rows[10], rows[3005]]
    staged = spark.createDataFrame([(*r[:6], list(r[6])) for r in rows], STAGED_SCHEMA).repartition(7)
    got = {(r.table_name, r.run_id): (r.previous_run_id, r.previous_count) for r in row_count_growth(staged).collect()}
    want = {}
    by_table = {}
    for rec in sorted(set(rows), key=lambda x: (x[3], x[0], x[1])):
        by_table.setdefault(rec[3], []).append(rec)
    for table, recs in by_table.items():
        for before, after in zip(recs, recs[1:]):
            want[(table, after[0])] = (before[0], before[4])
    assert got == want


def test_in_source_plan_issues_one_statement_per_listed_table():
    from tablecensus.plans.in_source import plan_statements

    src = JdbcSource("jdbc:postgresql://h:1/d", schema="public")
    listing = [
        ("users", 1, "id", "bigint"),
        ("users", 4, "created_at", "timestamp without time zone"),
        ("users", 2, "name", "character varying"),
        ("users", 2, "name", "character varying"),
        ("products", 1, "id", "bigint"),
        ("products", 5, "last_modified", "timestamp without time zone"),
    ]
    specs = [
        TableSpec("users", "created_at", "db", 1),
        TableSpec("products", "LAST_MODIFIED", "db", 2),
        TableSpec("absent", None, "db", 3),
        TableSpec("users", None, "db", 4),
    ]
    planned = plan_statements(specs, listing, src)
    assert [(s.spec_id, sql) for s, _, sql in planned] == [
        (1, 'SELECT COUNT(*) AS row_count, MAX("created_at") AS latest FROM "public"."users"'),
        (2, 'SELECT COUNT(*) AS row_count, NULL AS latest FROM "public"."products"'),
        (4, 'SELECT COUNT(*) AS row_count, NULL AS latest FROM "public"."users"'),
    ]
    assert planned[0][1] == [("id", "bigint"), ("name", "character varying"), ("created_at", "timestamp without time zone")]
    with pytest.raises(TypeError):
        plan_statements([TableSpec("users", "name", "db", 9)], listing, src)


def test_normalised_drift_ignores_vocabulary_switches(spark):
    from tablecensus.operators.history import schema_drift

    first = [("id", "IntegerType()"), ("name", "StringType()"), ("price", "DecimalType(10,2)"), ("flag", "BooleanType()")]
    second = [("id", "integer"), ("name", "text"), ("price", "numeric"), ("flag", "integer"), ("new", "date")]
    third = [("id", "bigint"), ("name", "text"), ("price", "numeric")]
    staged = spark.createDataFrame(
        [(r, dt.datetime(2024, 1, r), "db", "t", 1, "x", cols) for r, cols in ((1, first), (2, second), (3, third))],
        STAGED_SCHEMA,
    )
    plain = sorted((r.run_id, r.column_name, r.change) for r in schema_drift(staged).collect())
    normal = sorted((r.run_id, r.column_name, r.change) for r in schema_drift(staged, normalise_vocabulary=True).collect())
    assert (2, "id", "retyped") in plain and (2, "name", "retyped") in plain
    assert normal == [
        (2, "flag", "retyped"),
        (2, "new", "added"),
        (3, "flag", "dropped"),
        (3, "id", "retyped"),
        (3, "new", "dropped"),
    ]


def test_history_append_finishes_a_partial_run_and_ignores_others(spark, scratch):
    history = os.path.join(scratch, "history")
    other = (7, dt.datetime(2025, 1, 1), "db", "other", 5, "2024-11-30T00:00:00", [("id", "IntegerType()")])
    spark.createDataFrame([other], STAGED_SCHEMA).write.parquet(history)  # another run with the same time
    _, resolve = small_tables(spark)
    specs = [TableSpec("t1", "ts", "db", 1), TableSpec("t2", None, "db", 2), TableSpec("t2", None, "db", 3)]
    catalog = build_catalog(spark, specs, resolve, AS_OF)
    append_run(spark, history, catalog.where("spec_id = 2"), AS_OF)  # stands for an append that was cut off
    added = append_run(spark, history, catalog, AS_OF)
    assert sorted((r.run_id, r.table_name) for r in added.collect()) == [(8, "t1"), (8, "t2"), (8, "t2")]
    assert spark.read.parquet(history).count() == 4


def test_batched_run_survives_a_stop_while_its_time_is_written(spark, scratch):
    _, resolve = small_tables(spark)
    run = os.path.join(scratch, "run")
    os.makedirs(os.path.join(run, "run", "v-20250101T000000000000Z-cut"))  # a version that never committed
    final = catalog_in_batches(spark, [TableSpec("t1", "ts", "db", 1)], resolve, run, AS_OF)
    assert final.count() == 1 and as_of_of_run(spark, run) == AS_OF


def test_replayed_stream_batch_changes_nothing(spark, scratch):
    from tablecensus.streaming.catalog_latest import maintain_latest_catalog

    landing, current, checkpoint = (os.path.join(scratch, x) for x in ("landing", "current", "checkpoint"))
    for run in (2, 1):
        row = (run, dt.datetime(2025, 1, run), "db", "t", run * 10, "2024-11-30T00:00:00", [("id", "IntegerType()")])
        spark.createDataFrame([row], STAGED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        maintain_latest_catalog(spark, landing, current, checkpoint)
    for name in ("1", ".1.crc"):  # the second batch is written, but never logged as done
        os.remove(os.path.join(checkpoint, "commits", name))
    rows = maintain_latest_catalog(spark, landing, current, checkpoint).collect()
    assert [(r.run_id, r.row_count) for r in rows] == [(2, 20)]


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_in_source_catalog_is_staged(spark, tmp_path, layout):
    """With a stand-in for the database that answers from fixed rows, made up for the test."""
    from tablecensus.model import CATALOG_SCHEMA, RECORD_SCHEMA
    from tablecensus.plans.in_source import stage_catalog_in_source
    from tablecensus.plans.staging import read_json_array, read_json_lines

    class Answers(JdbcSource):
        def query(self, spark, sql):
            if "information_schema" in sql:
                return spark.sql("""SELECT * FROM VALUES ('users', 2, 'seen', 'timestamp without time zone'), ('users', 1, 'id', 'bigint'),
                                    ('items', 1, 'id', 'bigint') AS t(table_name, ordinal_position, column_name, data_type)""")
            latest = "TIMESTAMP_NTZ '2024-05-06 07:08:09'" if 'MAX("seen")' in sql else "NULL"
            return spark.sql(f"SELECT {7 if 'users' in sql else 0}L AS row_count, {latest} AS latest")

    specs = [TableSpec("users", "seen", "db", 2), TableSpec("items", None, "db", 1), TableSpec("absent", None, "db", 3)]
    path = stage_catalog_in_source(spark, specs, Answers("jdbc:postgresql://h:1/d"), str(tmp_path), "2025-01-01T00:00:00", layout)
    read, schema = (read_json_array, RECORD_SCHEMA) if layout == "array" else (read_json_lines, CATALOG_SCHEMA)
    rows = read(spark, path, schema).orderBy("table_name").collect()
    assert [(r.table_name, r.row_count, r.last_updated, [tuple(c) for c in r.columns]) for r in rows] == [
        ("items", 0, "2025-01-01T00:00:00", [("id", "bigint")]),
        ("users", 7, "2024-05-06T07:08:09", [("id", "bigint"), ("seen", "timestamp without time zone")])]
