"""Values that take up a large share of a column: placeholders, defaults, codes, skewed join keys.

A first pass keeps a small summary of frequent items per column, which executors
merge; no column is grouped in full, however many different values it has.  A second
pass counts the few candidates exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.operators.column_values import column_values, comparable, list_columns, value_text_sql
from tablecensus.plans.union import union_all
from tablecensus.sources.files import shared_folder

SCHEMA = ("table_name string, column_position int, column_name string, value_text string, value_number double, "
          "value_count bigint, row_count bigint")


def dominant_values(spark: SparkSession, frames: Mapping[str, DataFrame], least_percent: int = 5) -> DataFrame:
    """One row per column and non-null value in at least two rows and ``least_percent`` of
    the table's rows.

    ``value_text`` holds text, integers, booleans and times, ``value_number`` numbers
    with a fraction.  The summaries count a value short by less than a hundredth of
    the least share, so none that qualifies is missed.
    """
    columns = list_columns(frames, ("integer", "text", "number", "time", "boolean"))
    if not columns:
        return spark.createDataFrame([], SCHEMA)
    shared_folder(spark)
    # Fewer than 100 / least_percent values can have the share; those just below it and null may rank among them.
    wanted, tracked = 2 * ceil(100 / least_percent) + 1, ceil(50_000 / least_percent)
    summaries, values = [], []
    for table, df in frames.items():
        listed = [c for c in columns if c.table_name == table]
        if not listed:
            continue
        types = {field.name: field.dataType for field in df.schema.fields}
        texts = df.select(F.lit(1), *[comparable(F.expr(value_text_sql(c.column_name, types[c.column_name]))).alias(f"v{c.column_id}")
                                      for c in listed])
        top = ", ".join(f"named_struct('column_id', {c.column_id}, 'top', approx_top_k(v{c.column_id}, {wanted}, {tracked}).item)"
                        for c in listed)
        summaries.append(texts.selectExpr("count(1) AS row_count", f"array({top}) AS tops").selectExpr("row_count", "inline(tops)"))
        values.append(column_values(df, listed))
    candidates = (union_all(summaries).select("column_id", "row_count", F.explode("top").alias("candidate"))
                  .filter("candidate IS NOT NULL").checkpoint())
    counted = (union_all(values).withColumn("candidate", comparable(F.col("value")))
               # A fixed number of candidates per column, so small however large the tables.
               .join(F.broadcast(candidates), ["column_id", "candidate"])
               .groupBy("column_id", "value", "row_count").agg(F.count(F.lit(1)).alias("value_count")))
    names = spark.createDataFrame([tuple(c) for c in columns], "column_id int, table_name string, column_position int, column_name string, kind string")
    enough = (F.col("value_count") >= 2) & (100 * F.col("value_count") >= least_percent * F.col("row_count"))
    number = F.col("kind") == "number"
    return counted.filter(enough).join(F.broadcast(names), "column_id").select(
        "table_name", "column_position", "column_name", F.when(~number, F.col("value")).alias("value_text"),
        F.when(number, F.col("value")).cast("double").alias("value_number"), "value_count", "row_count")
