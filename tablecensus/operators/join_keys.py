"""Which columns refer to a key: inclusion dependencies between the columns of many tables.

One shuffle brings the occurrences of a value in all columns together, which gives
the set of columns that hold it.  Values with one set are then counted together, so
what follows depends on the number of different sets and not on the data: a column's
distinct values, whether it is a key, and how many values two columns share.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.operators.column_values import TableColumn, column_values, comparable, list_columns
from tablecensus.plans.union import union_all
from tablecensus.sources.files import shared_folder

SCHEMA = ("table_name string, column_name string, key_table string, key_column string, "
          "distinct_values bigint, matched_values bigint, key_values bigint")


def _holder_sets(frames: Mapping[str, DataFrame], columns: list[TableColumn]) -> DataFrame:
    """``(kind, absent, holders, n)``: how many values are held by exactly the columns
    ``holders``, an array of (column_id, repeated); ``absent`` marks nulls."""
    by_table = {table: [c for c in columns if c.table_name == table] for table in frames}
    values = union_all([column_values(frames[table], listed) for table, listed in by_table.items() if listed])
    texts = [c.column_id for c in columns if c.kind == "text"]
    kind = F.when(F.col("column_id").isin(texts), "text").otherwise("integer")
    counted = (values.select("column_id", comparable(F.col("value")).alias("value"))
               .groupBy("column_id", "value").agg(F.count(F.lit(1)).alias("n")))
    holder = F.struct("column_id", (F.col("n") > 1).alias("repeated"))
    held = counted.groupBy(kind.alias("kind"), "value").agg(F.array_sort(F.collect_list(holder)).alias("holders"))
    return held.groupBy("kind", F.col("value").isNull().alias("absent"), "holders").agg(F.count(F.lit(1)).alias("n"))


def join_key_candidates(spark: SparkSession, frames: Mapping[str, DataFrame], least_percent: int = 95) -> DataFrame:
    """One row per column and key of another column that holds at least ``least_percent``
    of the column's distinct values.

    A key is an integer or text column with rows, without nulls and without a value
    that occurs twice.  Columns are compared with keys of their own kind, integers by
    value whatever their width, text exactly.  ``frames`` maps names to tables.
    """
    columns = list_columns(frames, ("integer", "text"))
    if not columns:
        return spark.createDataFrame([], SCHEMA)
    shared_folder(spark)
    sets = _holder_sets(frames, columns).checkpoint()
    each = sets.select("absent", "n", F.inline("holders")).groupBy("column_id").agg(
        F.sum(F.when(~F.col("absent"), F.col("n")).otherwise(0)).alias("distinct_values"),
        F.max(F.col("absent") | F.col("repeated")).alias("no_key"))
    names = spark.createDataFrame([(c.column_id, c.table_name, c.column_name) for c in columns],
                                  "column_id int, table_name string, column_name string")
    known = each.filter("distinct_values > 0").join(names, "column_id")
    keys = known.filter("NOT no_key").select(
        F.col("column_id").alias("key_id"), F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"),
        F.col("distinct_values").alias("key_values"))
    present = sets.filter("NOT absent AND size(holders) > 1").select("n", "holders", F.explode("holders.column_id").alias("key_id"))
    shared = (present.join(keys.select("key_id"), "key_id").select("key_id", "n", F.explode("holders.column_id").alias("column_id"))
              .filter("key_id <> column_id").groupBy("key_id", "column_id").agg(F.sum("n").alias("matched_values")))
    return (shared.join(known, "column_id").join(keys, "key_id")
            .filter(100 * F.col("matched_values") >= least_percent * F.col("distinct_values"))
            .select("table_name", "column_name", "key_table", "key_column", "distinct_values", "matched_values", "key_values"))
