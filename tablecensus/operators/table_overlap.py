"""Tables that share many of their rows, from samples of row hashes.

A table keeps the row hashes that end in a number of zero bits, chosen so that a few
ten thousand remain; of two tables, the one that keeps fewer decides which hashes
both are compared on.  Any two tables thus sample the same rows, and small tables
are compared whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecensus.operators.column_values import row_hash_sql
from tablecensus.sources.files import shared_folder


def row_hashes(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, row_hash)`` for every row of a table."""
    return df.select(F.lit(table_name).alias("table_name"), F.expr(row_hash_sql(df.schema)).alias("row_hash"))


def overlapping_tables(rows: DataFrame, sample: int = 32_768) -> DataFrame:
    """One row per pair of tables that share sampled rows: ``table_name`` (the first by
    name), ``other_table`` and ``overlap``, the distinct rows in both divided by those
    in at least one.

    ``rows`` has ``(table_name, row_hash)`` for all tables, repeats included.  Tables of
    up to ``sample`` distinct rows are compared exactly.  Of larger ones at least about
    ``sample`` rows count, which keeps the error of an overlap of 0.05 near 2% of it
    (one standard deviation) and that of larger ones below.
    """
    shared_folder(rows.sparkSession)
    sizes = rows.groupBy("table_name").agg(F.expr("hll_sketch_estimate(hll_sketch_agg(row_hash, 12))").alias("n"))
    levels = sizes.select("table_name", F.greatest(F.lit(0), F.floor(F.log2(F.col("n") / sample))).cast("int").alias("level"))
    # Zero bits at the end of a hash: what its lowest set bit is a power of.
    zeros = F.expr("CASE WHEN row_hash = 0 THEN 64 ELSE bit_count((row_hash & -row_hash) - 1) END")
    kept = (rows.withColumn("zeros", zeros).join(levels, "table_name").filter("zeros >= level")
            .groupBy("table_name", "row_hash").agg(F.first("zeros").alias("zeros"), F.first("level").alias("level")))
    # Rows held by the same tables are counted together, so pairs are formed once per set of tables.
    sets = (kept.groupBy("row_hash", "zeros").agg(F.array_sort(F.collect_list(F.struct("table_name", "level"))).alias("holders"))
            .groupBy("holders", "zeros").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    each = sets.select("zeros", "n", F.inline("holders"))
    by_zeros = each.groupBy("table_name", "zeros").agg(F.sum("n").alias("n"))
    pairs = (sets.filter("size(holders) > 1").select("n", "holders", F.explode("holders").alias("a"))
             .select("n", "a", F.explode("holders").alias("b")).filter("a.table_name < b.table_name")
             .groupBy(F.col("a.table_name").alias("table_name"), F.col("b.table_name").alias("other_table"),
                      F.greatest("a.level", "b.level").alias("level")).agg(F.sum("n").alias("common")))

    def sampled(side: str, name: str) -> DataFrame:
        return pairs.join(by_zeros.select(F.col("table_name").alias(side), "zeros", "n"), side).filter("zeros >= level").groupBy(
            "table_name", "other_table").agg(F.sum("n").alias(name))

    key = ["table_name", "other_table"]
    return (pairs.join(sampled("table_name", "n_a"), key).join(sampled("other_table", "n_b"), key)
            .select(*key, (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("overlap")))
