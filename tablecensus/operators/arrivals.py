"""Rows per day by a table's freshness column, to spot failed or partial loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import spark_column


def rows_per_day(df: DataFrame, table_name: str, timestamp_column: str) -> DataFrame:
    """``(table_name, timestamp_column, day, row_count)`` for every day on which the
    column has a value; reads that column alone."""
    day = spark_column(timestamp_column).cast("date")
    return df.where(day.isNotNull()).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(timestamp_column).alias("timestamp_column"), "day", "row_count")


def with_silent_days(days: DataFrame) -> DataFrame:
    """``days`` with ``silent_days``, the days without rows since the column's
    previous day with rows; 0 for its first day.  Windows hold one row per day."""
    before = F.lag("day").over(Window.partitionBy("table_name", "timestamp_column").orderBy("day"))
    return days.withColumn("silent_days", F.coalesce(F.date_diff("day", before) - 1, F.lit(0)))
