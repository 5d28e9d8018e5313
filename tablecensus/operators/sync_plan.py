"""What a catalog tool must do to match the source database: register new
tables, refresh changed ones and retire those that are gone."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecensus.operators.listing import TABLE_KEY
from tablecensus.operators.source_drift import split_table_name


def _lower(name: str) -> Column:
    """The label in lower case, A to Z only."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def sync_plan(staged: DataFrame, listing: DataFrame, default_schema: str = "public") -> DataFrame:
    """One row per listed table with ``action`` register (never staged), refresh
    (its latest record has other column names) or keep, and one row with action
    retire per staged table that the source no longer lists.

    A table may have been staged as ``schema.table`` or, in the default schema,
    by its bare name; labels are matched ignoring case.  Records are reduced to
    the latest of each staged name before the join.
    """
    listed = listing.groupBy(*TABLE_KEY).agg(F.sort_array(F.collect_set("column_name")).alias("listed"))
    dotted = F.concat_ws(".", "table_schema", "table_name")
    names = F.when(F.col("table_schema") == default_schema, F.array(dotted, "table_name")).otherwise(F.array(dotted))
    listed = listed.withColumn("label", _lower("table_catalog")).withColumn("staged_name", F.explode(names))
    columns = F.coalesce(F.transform("columns", lambda c: c["column_name"]), F.array().cast("array<string>"))
    latest = (
        staged.select(_lower("database_name").alias("label"), F.col("table_name").alias("staged_name"),
                      F.struct("run_id", "staged_at", F.sort_array(F.array_distinct(columns)).alias("staged")).alias("record"))
        .groupBy("label", "staged_name").agg(F.max("record").alias("record"))
    )
    action = F.when(F.col("record").isNull(), "register").when(F.col("record.staged") != F.col("listed"), "refresh").otherwise("keep")
    current = (
        listed.join(latest, ["label", "staged_name"], "left")
        .groupBy(*TABLE_KEY).agg(F.max("record").alias("record"), F.first("listed").alias("listed"))
        .select(F.col("table_catalog").alias("database_name"), "table_schema", "table_name", action.alias("action"))
    )
    schema, table = split_table_name(F.col("staged_name"), default_schema)
    gone = latest.join(listed, ["label", "staged_name"], "left_anti").select(
        F.col("label").alias("database_name"), schema.alias("table_schema"), table.alias("table_name"), F.lit("retire").alias("action"))
    return current.unionByName(gone.distinct())
