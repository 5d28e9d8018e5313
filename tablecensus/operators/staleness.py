"""When tables were stale, from the staged history, and when several were at once.

Times are cut into slices of a month.  What a slice needs to know of the earlier ones
(how far they keep a table fresh, how many tables are stale) comes from one summary
row per slice, so no task holds the whole history of a table or schema.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import parse_iso_time

SCHEMA_KEY = ["database_name", "table_schema"]
TABLE_KEY = [*SCHEMA_KEY, "table_name"]


def qualified_names(staged: DataFrame) -> DataFrame:
    """``staged`` with database_name in lower case (A to Z), and the staged name split at
    its first dot into table_schema and table_name; names without a dot are in public."""
    name, dot = F.col("table_name"), F.instr("table_name", ".")
    lower = F.translate("database_name", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return staged.withColumns({
        "database_name": lower, "table_schema": F.when(dot > 0, F.substring_index(name, ".", 1)).otherwise("public"),
        "table_name": F.when(dot > 0, name.substr(dot + 1, F.length(name))).otherwise(name)})


def freshness_reach(staged: DataFrame, threshold_days: float = 30) -> DataFrame:
    """Per table and staged_at, how long its records of that moment keep the table fresh:
    ``reach``, the threshold after the latest last_updated, or null if that is over by
    then.  Records without a readable time are ignored."""
    until = parse_iso_time(F.col("last_updated")) + F.lit(timedelta(days=threshold_days))
    return (qualified_names(staged.select("database_name", "table_name", "staged_at", until.alias("reach")))
            .filter("reach IS NOT NULL").groupBy(*TABLE_KEY, "staged_at").agg(F.max(F.when(F.col("reach") > F.col("staged_at"), F.col("reach"))).alias("reach")))


def _slice(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def stale_periods(reaches: DataFrame) -> DataFrame:
    """Unbroken stale periods of every table: ``stale_since`` and ``fresh_again``, the
    staged_at of the record that ended the period, null if none did.

    ``reaches`` is what :func:`freshness_reach` gives.  A record keeps its table fresh
    from its staged_at up to its reach; from its first staged_at on, a table is stale
    whenever none does.  Periods that would start after the last staged_at of all
    records are left out.
    """
    sliced = reaches.withColumn("slice", _slice("staged_at"))
    # A table counts as covered up to its first record, where its first period may start.
    summary = sliced.groupBy(*TABLE_KEY, "slice").agg(F.max("reach").alias("far"), F.min("staged_at").alias("first"))
    earlier = Window.partitionBy(*TABLE_KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*TABLE_KEY)
    carried = summary.select(*TABLE_KEY, "slice", F.greatest(F.max("far").over(earlier), F.min("first").over(whole)).alias("carried"))
    before = Window.partitionBy(*TABLE_KEY, "slice").orderBy("staged_at").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("carried", F.max("reach").over(before))
    ended = (sliced.join(carried, [*TABLE_KEY, "slice"]).withColumn("stale_since", covered)
             .filter("reach IS NOT NULL AND staged_at > stale_since")
             .select(*TABLE_KEY, "stale_since", F.col("staged_at").alias("fresh_again")))
    last = reaches.agg(F.max("staged_at").alias("last"))
    still = (summary.groupBy(*TABLE_KEY).agg(F.greatest(F.max("far"), F.min("first")).alias("stale_since"))
             .join(F.broadcast(last), F.col("stale_since") <= F.col("last"))
             .select(*TABLE_KEY, "stale_since", F.lit(None).cast("timestamp_ntz").alias("fresh_again")))
    return ended.unionByName(still)


def stale_together(periods: DataFrame, until: DataFrame) -> DataFrame:
    """Stretches of time in which the same number of a schema's tables, at least two, are
    stale: ``from_time``, ``to_time`` and ``stale_tables``.

    ``periods`` has stale_since and fresh_again; periods without an end run to the one
    time in ``until``.  Each start adds one and each end takes one away, so the work
    grows with the number of periods and not with that of overlaps.
    """
    end = F.coalesce("fresh_again", "until")
    steps = periods.join(F.broadcast(until.toDF("until"))).select(*SCHEMA_KEY, F.inline(F.array(
        F.struct(F.col("stale_since").alias("time"), F.lit(1).alias("step")), F.struct(end.alias("time"), F.lit(-1).alias("step")))))
    changes = steps.groupBy(*SCHEMA_KEY, "time").agg(F.sum("step").alias("step")).filter("step <> 0").withColumn("slice", _slice("time"))
    by_slice = Window.partitionBy(*SCHEMA_KEY).orderBy("slice")
    carried = changes.groupBy(*SCHEMA_KEY, "slice").agg(F.sum("step").alias("sum"), F.min("time").alias("first")).select(
        *SCHEMA_KEY, "slice", (F.sum("sum").over(by_slice) - F.col("sum")).alias("carried"), F.lead("first").over(by_slice).alias("next"))
    inside = Window.partitionBy(*SCHEMA_KEY, "slice").orderBy("time")
    return changes.join(carried, [*SCHEMA_KEY, "slice"]).select(
        *SCHEMA_KEY, F.col("time").alias("from_time"), F.coalesce(F.lead("time").over(inside), "next").alias("to_time"),
        (F.col("carried") + F.sum("step").over(inside)).alias("stale_tables")).filter("stale_tables >= 2")
