"""Table contracts, validated loads, default fills and seeded generators."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablecensus.functions.timefmt import ntz_literal
from tablecensus.operators import synthetic
from tablecensus.operators.contract import PRODUCTS, USERS, check_rows, fill_defaults, violation_counts
from tablecensus.plans.loading import validated_load

AS_OF = "2025-01-01T00:00:00"
T = dt.datetime(2024, 5, 5, 5, 5, 5)


def test_one_violation_of_each_kind(spark):
    # Made-up user rows for the test.
    users = spark.createDataFrame(
        [
            (1, None, "a@b.test", T),
            (2, "x" * 101, "a@b.test", T),
            (3, "Ok", "e" * 256, T),
            (4, "Ok", None, T),
            (5, "Dup", "d@b.test", T),
            (5, "Dup", "d@b.test", T),
            (6, "Fine", "f@b.test", None),
        ],
        "id bigint, name string, email string, created_at timestamp_ntz",
    )
    got = {r.kind: r.violations for r in violation_counts(users, USERS).collect()}
    assert got == {"null_name": 1, "null_email": 1, "long_name": 1, "long_email": 1, "duplicate_id": 1}


def test_products_price_overflow_and_zero_kinds(spark):
    products = spark.createDataFrame(
        [(1, "A Product", 123456789.5, "Books", T), (2, "B Product", 99999999.994, None, T), (3, "C Product", 99999999.995, "home", T)],
        "id bigint, item_name string, price double, category string, last_modified timestamp_ntz",
    )
    got = {r.kind: r.violations for r in violation_counts(products, PRODUCTS).collect()}
    assert got == {
        "null_item_name": 0,
        "long_item_name": 0,
        "null_price": 0,
        "price_overflow": 2,
        "long_category": 0,
        "duplicate_id": 0,
    }


def test_validated_load_keeps_exact_repeats_once_and_drops_conflicting_ids(spark, scratch):
    # Made-up user rows for the test.
    users = spark.createDataFrame(
        [
            (1, "Anna", "a@x.test", T),
            (1, "Anna", "a@x.test", T),
            (2, "Bo", "b@x.test", None),
            (3, "Cy", "c@x.test", T),
            (3, "Cyrus", "c@x.test", T),
            (4, " Dé ", "D@X.TEST", T),
            (5, None, "e@x.test", T),
        ],
        "id bigint, name string, email string, created_at timestamp_ntz",
    )
    loaded = validated_load(spark, users, USERS, scratch)
    assert sorted(tuple(r) for r in loaded.collect()) == [
        (1, "Anna", "a@x.test", T),
        (2, "Bo", "b@x.test", None),
        (4, " Dé ", "D@X.TEST", T),
    ]
    quarantine = spark.read.parquet(os.path.join(scratch, "users", "*", "outcome=quarantined")).select("rejected.*", "violations")
    reasons = {(r.id, r.name): list(r.violations) for r in quarantine.collect()}
    assert reasons == {(3, "Cy"): ["duplicate_id"], (3, "Cyrus"): ["duplicate_id"], (5, None): ["null_name"]}


def test_validated_load_of_no_rows_is_an_empty_typed_table(spark, scratch):
    users = spark.createDataFrame([], "id bigint, name string, email string, created_at timestamp_ntz")
    loaded = validated_load(spark, users, USERS, scratch)
    assert loaded.count() == 0 and loaded.columns == ["id", "name", "email", "created_at"]


def test_rows_that_differ_only_in_where_a_null_stands_conflict(spark):
    # Made-up user rows for the test.
    users = spark.createDataFrame([(1, "x", None, T), (1, None, "x", T), (2, "x", "x", T)], "id bigint, name string, email string, created_at timestamp_ntz")
    assert {(r.id, r.name): sorted(r.violations) for r in check_rows(users, USERS).collect()} == {
        (1, "x"): ["duplicate_id", "null_email"], (1, None): ["duplicate_id", "null_name"], (2, "x"): []}


def test_loaded_table_keeps_declared_lengths_and_key(spark, scratch):
    from tablecensus.operators.schema import describe_columns
    from tablecensus.plans.loading import typed_load

    users = spark.createDataFrame([(1, "Anna", "a@x.test", T)], "id bigint, name string, email string, created_at timestamp_ntz")
    for load in (typed_load, validated_load):
        schema = load(spark, users, USERS, os.path.join(scratch, load.__name__)).schema
        assert describe_columns(schema, "native")[1:3] == [("name", "varchar(100)"), ("email", "varchar(255)")]
        assert schema["id"].metadata["declared_key"] and "declared_key" not in schema["name"].metadata


def test_validated_products_round_half_away_from_zero(spark, scratch):
    products = spark.createDataFrame(
        [(1, "A Product", 2.675, None, T), (2, "B Product", -0.125, " Home", None)],
        "id bigint, item_name string, price double, category string, last_modified timestamp_ntz",
    )
    loaded = {r.id: r for r in validated_load(spark, products, PRODUCTS, scratch).collect()}
    assert str(loaded[1].price) == "2.68" and str(loaded[2].price) == "-0.13"
    assert loaded[2].category == " Home" and loaded[2].last_modified is None


def test_rows_failing_several_rules_list_every_rule(spark):
    users = spark.createDataFrame([(7, "n" * 150, None, T)], "id bigint, name string, email string, created_at timestamp_ntz")
    assert sorted(check_rows(users, USERS).first().violations) == ["long_name", "null_email"]


def test_default_fill_uses_load_time_only_when_the_column_is_omitted(spark):
    # Made-up user rows for the test.
    rows = spark.createDataFrame([(1, "A", "a@x.test", None), (2, "B", "b@x.test", T)], "id bigint, name string, email string, created_at timestamp_ntz")
    given = {r.id: r.created_at for r in fill_defaults(rows, USERS, ntz_literal(AS_OF)).collect()}
    omitted = {r.id: r.created_at for r in fill_defaults(rows.drop("created_at"), USERS, ntz_literal(AS_OF)).collect()}
    assert given == {1: None, 2: T}
    assert omitted == {1: dt.datetime(2025, 1, 1), 2: dt.datetime(2025, 1, 1)}


def test_generators_are_stable_across_partitionings_and_seeds(spark):
    one = sorted(tuple(r) for r in synthetic.users(spark, 300, 7, AS_OF, num_partitions=1).collect())
    four = sorted(tuple(r) for r in synthetic.users(spark, 300, 7, AS_OF, num_partitions=4).collect())
    other = sorted(tuple(r) for r in synthetic.users(spark, 300, 8, AS_OF, num_partitions=4).collect())
    assert one == four and one != other
    p1 = synthetic.products(spark, 300, 7, AS_OF, num_partitions=1).collect()
    p3 = synthetic.products(spark, 300, 7, AS_OF, num_partitions=3).collect()
    assert sorted(map(tuple, p1)) == sorted(map(tuple, p3))


def test_generated_values_follow_their_formats(spark):
    n = 2000
    u = synthetic.users(spark, n, 3, AS_OF)
    as_of = dt.datetime(2025, 1, 1)
    checks = u.agg(
        F.count_distinct("id").alias("ids"),
        F.min("id").alias("lo"),
        F.max("id").alias("hi"),
        F.count_if(~F.col("name").rlike(r"^[A-Z][a-z]{9}$")).alias("bad_names"),
        F.count_if(~F.col("email").rlike(r"^[a-z]{6}@[a-z]{4}\.com$")).alias("bad_emails"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        F.count_if(F.second("created_at") != 0).alias("not_whole_minutes"),
    ).first()
    assert (checks.ids, checks.lo, checks.hi) == (n, 1, n)
    assert checks.bad_names == 0 and checks.bad_emails == 0 and checks.not_whole_minutes == 0
    assert as_of - dt.timedelta(days=365, hours=23, minutes=59) <= checks.first and checks.last <= as_of
    p = synthetic.products(spark, n, 3, AS_OF)
    pc = p.agg(
        F.count_if(~F.col("item_name").rlike(r"^[A-Z][a-z]{7} Product$")).alias("bad"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.count_distinct("category").alias("cats"),
    ).first()
    assert pc.bad == 0 and float(pc.lo) >= 10.0 and float(pc.hi) <= 999.99 and pc.cats == 5
    shares = {r.category: r["count"] for r in p.groupBy("category").count().collect()}
    assert set(shares) == {"Electronics", "Clothing", "Books", "Home", "Sports"}
    assert all(abs(v / n - 0.2) < 0.05 for v in shares.values())


def test_generated_rows_meet_their_declared_contracts(spark):
    from tablecensus.operators.contract import DEMO_PRODUCTS, DEMO_USERS

    u = synthetic.users(spark, 500, 11, AS_OF)
    p = synthetic.products(spark, 500, 11, AS_OF)
    assert all(r.violations == 0 for r in violation_counts(u, DEMO_USERS).collect())
    assert all(r.violations == 0 for r in violation_counts(p, DEMO_PRODUCTS).collect())


def test_ten_row_demo_catalog_has_the_documented_shape(spark, scratch):
    from tablecensus.plans.demo import setup_and_extract

    records = {
        r.table_name: r
        for r in setup_and_extract(
            spark, os.path.join(scratch, "db"), os.path.join(scratch, "stage"), 10, 10, 42, AS_OF
        ).collect()
    }
    assert [(c.column_name, c.data_type) for c in records["users"].columns] == [
        ("id", "IntegerType()"),
        ("name", "StringType()"),
        ("email", "StringType()"),
        ("created_at", "TimestampType()"),
    ]
    assert [(c.column_name, c.data_type) for c in records["products"].columns] == [
        ("id", "IntegerType()"),
        ("item_name", "StringType()"),
        ("price", "DecimalType(10,2)"),
        ("category", "StringType()"),
        ("last_modified", "TimestampType()"),
    ]
    assert {t: (r.database_name, r.row_count) for t, r in records.items()} == {
        "users": ("metadata_source", 10),
        "products": ("metadata_source", 10),
    }
    for r in records.values():
        last = dt.datetime.fromisoformat(r.last_updated)
        assert dt.datetime(2025, 1, 1) - dt.timedelta(days=366) <= last <= dt.datetime(2025, 1, 1)


def test_profiles_do_not_depend_on_partitioning(spark, data_root):
    from tablecensus.operators.profiling import profile

    users = spark.read.parquet(os.path.join(data_root, "sf0.01", "users.parquet"))
    results = {tuple(profile(users.repartition(k), "created_at", AS_OF, "users").first()) for k in (1, 3, 17)}
    assert len(results) == 1
