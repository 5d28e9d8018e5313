"""Pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.sources.files import shared_folder

#: White space that separates words: blank, tab, newline, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later
    steps neither recompute it nor depend on an executor that may be lost."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def words_of(text: Column, gap: str = WORD_GAP) -> Column:
    """The words of a text as an array; null and blank texts give an empty one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, *, spread_by: str, ways: int = 32) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row a key; null matches null.

    The rows of a key go to up to ``ways`` tasks, told apart by the column
    ``spread_by``, so a key that holds a large share of all rows does not burden one.
    """
    dealt = rows.withColumn("_way", F.pmod(F.xxhash64(spread_by), F.lit(ways)))
    copies = lookup.withColumnRenamed(key, "_key").withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(ways - 1)).cast("array<bigint>")))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_way") == F.col("_copy"))
    return dealt.join(copies, same, "left").drop("_way", "_key", "_copy")
