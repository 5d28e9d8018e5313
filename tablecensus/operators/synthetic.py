"""Reproducible synthetic demo tables of any size.

Rows come from ``spark.range``, which supplies the serial id, and every
random choice is a hash draw.  The draws of one field of one row are read
from a stream of hex digits, ``md5("<seed>:<field>:<id>:0")``,
``md5("<seed>:<field>:<id>:1")``, ... concatenated; draw ``i`` is the
integer written by hex digits ``8i`` to ``8i + 7`` of that stream, so each
digest gives four draws.  A draw depends only on the seed, the field, the
id and the draw number, never on partitioning or execution order: the same
parameters give the same rows however the work is split, and any engine
with ``md5`` can reproduce them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import ntz_literal

# The five product categories, drawn with equal probability.
CATEGORIES = ("Electronics", "Clothing", "Books", "Home", "Sports")

ROWS_PER_PARTITION = 2_000_000


DRAWS_PER_DIGEST = 4


def hex_stream(seed: int, field: str, row_id: Column, draws: int) -> Column:
    """The hex digits holding ``draws`` draws of one field of one row."""
    digests = [
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"), F.lit(str(block))))
        for block in range(math.ceil(draws / DRAWS_PER_DIGEST))
    ]
    return digests[0] if len(digests) == 1 else F.concat(*digests)


def draw(stream: Column, index: int) -> Column:
    """Draw ``index`` of a hex stream: a uniform integer in [0, 2^32)."""
    return F.conv(F.substring(stream, 8 * index + 1, 8), 16, 10).cast("bigint")


def letters(stream: Column, count: int, first: int = 0) -> Column:
    """``count`` lower-case ASCII letters from draws ``first`` onwards."""
    return F.concat(*[F.chr(F.lit(97) + draw(stream, first + i) % 26) for i in range(count)])


def recent_time(stream: Column, as_of, days_back: int = 365) -> Column:
    """``as_of`` minus 0..days_back days, 0..23 hours and 0..59 minutes (draws 0, 1, 2)."""
    days = draw(stream, 0) % (days_back + 1)
    hours = draw(stream, 1) % 24
    minutes = draw(stream, 2) % 60
    offset = F.make_dt_interval(days.cast("int"), hours.cast("int"), minutes.cast("int"), F.lit(0))
    return ntz_literal(as_of) - offset


def uniform_price(stream: Column) -> Column:
    """Two-decimal price from 10.00 to 999.99, uniform over the cents (draw 0)."""
    cents = F.lit(1000) + draw(stream, 0) % 99000
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def pick(stream: Column, choices) -> Column:
    """One of ``choices`` with equal probability (draw 0)."""
    options = F.array(*[F.lit(c) for c in choices])
    return F.element_at(options, (draw(stream, 0) % len(choices) + 1).cast("int"))


def _ids(spark: SparkSession, n: int, num_partitions: int | None) -> DataFrame:
    parts = num_partitions or max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION))
    return spark.range(1, n + 1, numPartitions=parts)


def users(spark: SparkSession, n: int, seed: int, as_of, num_partitions: int | None = None) -> DataFrame:
    """n demo users: id 1..n, a capitalised 10-letter name, an email and a creation time."""
    row_id = F.col("id")
    streams = _ids(spark, n, num_partitions).select(
        row_id,
        hex_stream(seed, "name", row_id, 10).alias("_name"),
        hex_stream(seed, "email_local", row_id, 6).alias("_local"),
        hex_stream(seed, "email_domain", row_id, 4).alias("_domain"),
        hex_stream(seed, "created_at", row_id, 3).alias("_created"),
    )
    return streams.select(
        row_id,
        F.initcap(letters(F.col("_name"), 10)).alias("name"),
        F.concat(letters(F.col("_local"), 6), F.lit("@"), letters(F.col("_domain"), 4), F.lit(".com")).alias("email"),
        recent_time(F.col("_created"), as_of).alias("created_at"),
    )


def products(spark: SparkSession, n: int, seed: int, as_of, num_partitions: int | None = None) -> DataFrame:
    """n demo products: id 1..n, ``Word Product``, a price, a category and a change time."""
    row_id = F.col("id")
    streams = _ids(spark, n, num_partitions).select(
        row_id,
        hex_stream(seed, "item_name", row_id, 8).alias("_item"),
        hex_stream(seed, "price", row_id, 1).alias("_price"),
        hex_stream(seed, "category", row_id, 1).alias("_category"),
        hex_stream(seed, "last_modified", row_id, 3).alias("_modified"),
    )
    return streams.select(
        row_id,
        F.concat(F.initcap(letters(F.col("_item"), 8)), F.lit(" Product")).alias("item_name"),
        uniform_price(F.col("_price")).alias("price"),
        pick(F.col("_category"), CATEGORIES).alias("category"),
        recent_time(F.col("_modified"), as_of).alias("last_modified"),
    )
