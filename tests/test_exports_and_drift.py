"""The discovery feed and drift against the source, checked by hand-computed answers."""

import datetime as dt

from tablecensus.model import CATALOG_SCHEMA, STAGED_SCHEMA
from tablecensus.operators.arrivals import rows_per_day, with_silent_days
from tablecensus.operators.source_drift import drift_against_listing
from tablecensus.operators.sync_plan import sync_plan
from tablecensus.plans.exports import atlas_entities, discovery_feed
from tablecensus.sources.listing import LISTING_SCHEMA


def test_discovery_feed_has_one_row_per_column(spark):
    cat = spark.createDataFrame(
        [
            (1, "metadata_source", "users", 7, "2024-01-01T00:00:00", [("id", "LongType()"), ("name", "StringType()")]),
            (2, "metadata_source", "tenant_1.orders", 3, "2024-02-01T00:00:00", [("id", "LongType()")]),
            (3, "metadata_source", "empty", 0, "2024-02-01T00:00:00", []),
        ],
        CATALOG_SCHEMA,
    )
    feed = discovery_feed(cat)
    assert feed.columns == ["spec_id", "cluster", "schema", "name", "description", "col_name", "col_type", "col_description",
                            "col_sort_order", "row_count", "last_updated"]
    assert sorted(map(tuple, feed.collect()), key=lambda r: (r[0], r[8])) == [
        (1, "metadata_source", "public", "users", None, "id", "LongType()", None, 1, 7, "2024-01-01T00:00:00"),
        (1, "metadata_source", "public", "users", None, "name", "StringType()", None, 2, 7, "2024-01-01T00:00:00"),
        (2, "metadata_source", "public", "tenant_1.orders", None, "id", "LongType()", None, 1, 3, "2024-02-01T00:00:00"),
    ]
    ent = atlas_entities(cat).where("spec_id = 2").first()
    assert ent.entity_json == '{"typeName":"hive_table","attributes":{"name":"tenant_1.orders","qualifiedName":"metadata_source.tenant_1.orders"}}'


def test_drift_against_listing(spark):
    staged = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 1), "metadata_source", "users", 5, "x", [("id", "LongType()"), ("gone", "StringType()")]),
            (2, dt.datetime(2024, 2, 1), "Metadata_Source", "public.users", 6, "x",
             [("id", "IntegerType()"), ("gone", "StringType()"), ("price", "DecimalType(10,2)")]),
            (1, dt.datetime(2024, 1, 1), "metadata_source", "t2.orders", 1, "x", [("id", "bigint"), ("note", "text")]),
            (1, dt.datetime(2024, 1, 1), "metadata_source", "t3.lost", 1, "x", [("id", "bigint")]),
            (1, dt.datetime(2024, 1, 1), "metadata_source", "t3.bare", 0, "x", []),
            (1, dt.datetime(2024, 1, 1), "metadata_source", "t5.tags", 1, "x", [("a", "IntegerType()"), ("b", "ArrayType(LongType(), True)")]),
            (1, dt.datetime(2024, 1, 1), "metadata_source", "t5.none", 0, "x", []),
        ],
        STAGED_SCHEMA,
    )
    listing_rows = [
        ("metadata_source", "public", "users", "id", 1, "bigint", "NO", None, 64, 0, None),
        ("metadata_source", "public", "users", "price", 3, "numeric", "YES", None, 10, 2, None),
        ("metadata_source", "public", "users", "added", 4, "text", "YES", None, None, None, None),
        ("metadata_source", "t2", "orders", "id", 1, "integer", "NO", None, 32, 0, None),
        ("metadata_source", "t2", "orders", "note", 2, "text", "YES", None, None, None, None),
        ("metadata_source", "t4", "fresh", "id", 1, "bigint", "NO", None, 64, 0, None),
        ("metadata_source", "t5", "tags", "a", 1, "ARRAY", "YES", None, None, None, None),
        ("metadata_source", "t5", "tags", "b", 2, "ARRAY", "YES", None, None, None, None),
        ("metadata_source", "t5", "none", "id", 1, "bigint", "NO", None, 64, 0, None),
    ]
    listing = spark.createDataFrame(listing_rows, LISTING_SCHEMA)
    got = sorted((r.table_schema, r.table_name, r.column_name or "", r.change) for r in drift_against_listing(staged, listing).collect())
    assert got == [
        ("public", "users", "added", "column_not_staged"),
        ("public", "users", "gone", "column_missing_in_source"),
        ("public", "users", "id", "type_changed"),
        ("t2", "orders", "id", "type_changed"),
        ("t3", "bare", "", "table_missing_in_source"),
        ("t3", "lost", "id", "table_missing_in_source"),
        ("t4", "fresh", "id", "table_not_staged"),
        ("t5", "none", "id", "column_not_staged"),
        ("t5", "tags", "a", "type_changed"),
    ]


def test_sync_plan(spark):
    def record(run, label, table, *columns):
        return run, dt.datetime(2024, 1, run), label, table, 1, "x", [(c, "bigint") for c in columns]

    staged = spark.createDataFrame(
        [record(1, "Shop", "users", "id"), record(2, "shop", "public.users", "name", "id"), record(1, "shop", "t1.old", "id"),
         record(3, "shop", "t1.kept", "a"), record(1, "shop", "gone", "a"), record(2, "shop", "public.gone", "a"), record(1, "other", "users", "id")],
        STAGED_SCHEMA)
    listed = [("public", "users", "id"), ("public", "users", "name"), ("t1", "old", "id"), ("t1", "old", "more"), ("t1", "kept", "a"), ("t2", "new", "a")]
    listing = spark.createDataFrame([("SHOP", s, t, c) for s, t, c in listed], "table_catalog string, table_schema string, table_name string, column_name string")
    assert sorted(map(tuple, sync_plan(staged, listing).collect())) == [
        ("SHOP", "public", "users", "keep"), ("SHOP", "t1", "kept", "keep"), ("SHOP", "t1", "old", "refresh"), ("SHOP", "t2", "new", "register"),
        ("other", "public", "users", "retire"), ("shop", "public", "gone", "retire")]


def test_daily_arrivals_count_silent_days(spark):
    times = [dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5, 12), None]
    days = with_silent_days(rows_per_day(spark.createDataFrame([(t,) for t in times], "`at.time` timestamp_ntz"), "t", "at.time"))
    assert sorted((r.day.day, r.row_count, r.silent_days) for r in days.collect()) == [(1, 2, 0), (2, 1, 0), (5, 1, 2)]
