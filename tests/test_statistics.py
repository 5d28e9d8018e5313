"""Approximate statistics stay within their stated error of the exact values."""

import os

import duckdb
from pyspark.sql import functions as F

from tablecensus.jobs import profiling
from tablecensus.operators.column_stats import distinct_estimates, quantiles


def test_distinct_estimates_within_five_percent_and_exact_when_small(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {(r.table_name, r.column_name): r.distinct_estimate for r in profiling.column_distinct_estimates(spark, folder).collect()}
    for table in profiling.SOURCE_TABLES:
        df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        exact = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in df.columns]).first().asDict()
        for column, n in exact.items():
            e = est[(table, column)]
            if n < 100:
                assert e == n, (table, column, e, n)
            else:
                assert abs(e - n) <= 0.05 * n, (table, column, e, n)


def test_distinct_estimates_treat_text_exactly(spark):
    # Made-up values differing only by case, blanks and accents.
    df = spark.createDataFrame([("a",), ("A",), (" a",), ("á",), ("a",), (None,)], "t string")
    assert distinct_estimates(df, "x").first().distinct_estimate == 4.0


def test_quantiles_rank_within_one_percent_and_ends_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = profiling.timestamp_quantiles(spark, folder).collect()
    con = duckdb.connect()
    for table, column in (("users", "created_at"), ("products", "last_modified")):
        path = os.path.join(folder, f"{table}.parquet")
        values = sorted(v for (v,) in con.execute(f"SELECT {column} FROM '{path}' WHERE {column} IS NOT NULL").fetchall())
        n = len(values)
        for r in (r for r in got if r.table_name == table):
            if r.quantile == 0.0:
                assert r.value == values[0]
            elif r.quantile == 1.0:
                assert r.value == values[-1]
            else:
                lo = sum(1 for v in values if v < r.value)
                hi = sum(1 for v in values if v <= r.value)
                target = r.quantile * n
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_of_an_all_null_column_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "ts timestamp_ntz")
    assert all(r.value is None for r in quantiles(df, "t", "ts").collect())


def test_estimates_do_not_depend_on_the_width_of_the_table(spark):
    wide = spark.range(20000).select(*[(F.col("id") % (5000 + i)).alias(f"c{i}") for i in range(300)])
    got = {r.column_name: r.distinct_estimate for r in distinct_estimates(wide, "wide").collect()}
    narrow = {r.column_name: r.distinct_estimate for r in distinct_estimates(wide.select("c0", "c7", "c299"), "narrow").collect()}
    assert narrow == {name: got[name] for name in narrow}
    assert all(abs(got[f"c{i}"] - 5000 - i) <= 0.05 * 5000 for i in (0, 7, 299))


def test_empty_text_and_nulls_inside_arrays_are_values(spark):
    df = spark.createDataFrame(
        [("", [1]), ("a", [1, None]), ("b", [None, 1]), ("b", [1, None, None]), (None, None)], "t string, a array<int>")
    assert {r.column_name: r.distinct_estimate for r in distinct_estimates(df, "x").collect()} == {"t": 3.0, "a": 4.0}


def test_maps_are_equal_whatever_the_order_of_their_entries(spark):
    df = spark.sql("""SELECT * FROM VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)), (map('a', 1)), (map('a', CAST(NULL AS INT))),
                      (map()), (NULL) AS t(m)""")
    assert distinct_estimates(df, "x").first().distinct_estimate == 4.0
