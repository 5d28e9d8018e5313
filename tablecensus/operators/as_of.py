"""The catalog as it stood at past times.

Records are first reduced to the best one per table and asked time from which it can
count; only these go through the running maximum that carries a record forward.  A
window thus holds no more rows of a table than the result does, however long the
table's history is.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import as_of_timestamp, ntz_literal
from tablecensus.operators.history import RECORD_FIELDS, TABLE


def first_not_before(value: Column, times: list[datetime]) -> Column:
    """Position from 0 of the first of the ascending ``times`` that is not before
    ``value``, or their number; found by halving, so a long list costs little."""
    listed = F.array(*map(ntz_literal, times))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(times).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(times)) & (F.get(listed, at + step - 1) < value), at + step).otherwise(at))


def catalog_as_of(staged: DataFrame, times: Iterable[str | datetime]) -> DataFrame:
    """Per distinct time asked and table: ``as_of`` and the record in force, which among
    those staged by then has the greatest run_id, then the latest staged_at.

    Different records that tie in both give a row each, exact repeats one.  Tables
    without a record by then have no row.
    """
    asked = sorted({as_of_timestamp(t) for t in times})
    if not asked:
        return staged.select(F.lit(None).cast("timestamp_ntz").alias("as_of"), *TABLE, *RECORD_FIELDS).limit(0)
    best = (staged.withColumn("_from", first_not_before(F.col("staged_at"), asked)).filter(F.col("_from") < len(asked))
            .groupBy(*TABLE, "_from").agg(F.max(F.struct("run_id", "staged_at")).alias("_best")))
    by_time = Window.partitionBy(*TABLE).orderBy("_from")
    in_force = best.select(
        *TABLE, "_from", F.max("_best").over(by_time).alias("_best"),
        (F.coalesce(F.lead("_from").over(by_time), F.lit(len(asked))) - 1).alias("_to"))
    each = in_force.select(*TABLE, "_best.*", F.explode(F.sequence("_from", "_to")).alias("_time"))
    named = each.withColumn("as_of", F.get(F.array(*map(ntz_literal, asked)), "_time"))
    return named.join(staged.select(*TABLE, *RECORD_FIELDS).distinct(), [*TABLE, "run_id", "staged_at"]).select(
        "as_of", *TABLE, *RECORD_FIELDS)
