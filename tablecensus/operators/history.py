"""Analyses of staged catalog history.

Staged records carry run_id, staged_at, database_name, table_name,
row_count, last_updated and columns.  A table is an exact, case-sensitive
(database_name, table_name) pair.  The latest record of a table is the one
with the greatest run_id, then the latest staged_at; it is found with a
grouped ``max`` over a struct whose leading fields are those two, which is a
partial aggregate: each executor keeps one candidate per table before the
shuffle, however many records one table has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import as_of_timestamp, ntz_literal, parse_iso_time
from tablecensus.functions.typenames import TYPE_FAMILIES, TYPE_FAMILY_PREFIXES
from tablecensus.sources.files import shared_folder

TABLE = ["database_name", "table_name"]
RECORD_FIELDS = ["run_id", "staged_at", "row_count", "last_updated", "columns"]


def latest_records(staged: DataFrame, last_field: str = "columns") -> DataFrame:
    """One row per table: its record from the latest run, with the record's
    fields up to ``last_field``; later ones are not read.

    Ordering is by run_id, then staged_at; the remaining fields only break
    exact ties, so the choice is deterministic and repeats change nothing.
    """
    fields = RECORD_FIELDS[: RECORD_FIELDS.index(last_field) + 1]
    best = F.max(F.struct(*fields)).alias("_best")
    return staged.groupBy(*TABLE).agg(best).select(*TABLE, *[F.col(f"_best.{f}").alias(f) for f in fields])


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by table: a record from an older run
    never replaces a newer one, and merging the same input twice changes nothing."""
    cols = TABLE + RECORD_FIELDS
    both = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_records(both).select(*cols)


def with_previous(staged: DataFrame, columns: bool = True) -> DataFrame:
    """Distinct records, each with its own number, beside the table's previous
    record's run, count and columns (ordered by run_id, then staged_at).
    Without ``columns`` both column lists are left out.

    No step gathers one table into one task.  Records are range-sorted by
    (table, run_id, staged_at), which splits a table with many records across
    partitions, and numbered inside each partition; the sorted, numbered
    records are checkpointed so the numbers are fixed.  A record's
    predecessor is the row numbered one less, or for a partition's first row
    the last row of the nearest earlier partition (a broadcast of one row per
    partition).  The predecessor is joined on its unique number, so the join
    has no hot keys, and it counts only when it belongs to the same table.
    """
    shared_folder(staged.sparkSession)
    order = [*TABLE, "run_id", "staged_at", "_tie"]
    numbered = (
        staged.distinct()
        .withColumn("_tie", F.xxhash64(*TABLE, *RECORD_FIELDS))
        .drop(*([] if columns else ["columns"]))
        .orderBy(*order)
        .withColumn("_g", F.monotonically_increasing_id())
        .checkpoint()
    )
    partition = F.shiftright(F.col("_g"), 33)
    ends = numbered.groupBy(partition.alias("_p")).agg(F.max("_g").alias("_last"))
    before = ends.select("_p", F.lag("_last").over(Window.orderBy("_p")).alias("_before"))
    linked = numbered.join(F.broadcast(before), partition == F.col("_p")).withColumn(
        "_prev_g", F.when(F.col("_g") == F.shiftleft(F.col("_p"), 33), F.col("_before")).otherwise(F.col("_g") - 1)
    )
    prev = numbered.select(
        F.col("_g").alias("_prev_g"),
        F.col("database_name").alias("_prev_db"),
        F.col("table_name").alias("_prev_table"),
        F.col("run_id").alias("_prev_run"),
        F.col("row_count").alias("_prev_count"),
        *([F.col("columns").alias("_prev_columns")] if columns else []),
    )
    joined = linked.join(prev, on="_prev_g", how="left")
    same = F.coalesce(
        F.col("_prev_db").eqNullSafe(F.col("database_name")) & F.col("_prev_table").eqNullSafe(F.col("table_name")),
        F.lit(False),
    )
    return joined.select(
        *TABLE,
        *[f for f in RECORD_FIELDS if columns or f != "columns"],
        F.col("_g").alias("record_number"),
        F.when(same, F.col("_prev_run")).alias("previous_run_id"),
        F.when(same, F.col("_prev_count")).alias("previous_count"),
        *([F.when(same, F.col("_prev_columns")).alias("previous_columns")] if columns else []),
        same.alias("has_previous"),
    )


def row_count_growth(staged: DataFrame) -> DataFrame:
    """Per record with a predecessor: the count, the previous count, their
    difference and ratio (null when either is null or the previous is 0)."""
    recs = with_previous(staged, columns=False).where("has_previous")
    cur, prev = F.col("row_count"), F.col("previous_count")
    return recs.select(
        *TABLE,
        "run_id",
        "previous_run_id",
        "row_count",
        "previous_count",
        (cur - prev).alias("change"),
        F.when(prev != 0, cur.cast("double") / prev.cast("double")).alias("ratio"),
    )


def type_family(name: Column) -> Column:
    """The family of a type name in either vocabulary; unknown names stand for themselves."""
    exact = F.element_at(F.create_map(*[x for k, v in TYPE_FAMILIES.items() for x in (F.lit(k), F.lit(v))]), name)
    by_prefix = None
    for prefix, family in TYPE_FAMILY_PREFIXES:
        by_prefix = (F.when(name.startswith(prefix), family) if by_prefix is None else by_prefix.when(name.startswith(prefix), family))
    return F.coalesce(exact, by_prefix, name)


def schema_drift(staged: DataFrame, normalise_vocabulary: bool = False) -> DataFrame:
    """Columns added, dropped or retyped between consecutive records of a table.

    Names compare exactly.  By default a change of type vocabulary (such as
    ``IntegerType()`` to ``integer``) counts as retyped; with
    ``normalise_vocabulary`` two names in different vocabularies are
    compared by type family, and names in the same vocabulary as text.
    Both column lists of each record pair are exploded in one pass, tagged by
    side, and grouped by pair and column name, so the work is linear in the
    number of columns however wide a table is.
    """
    recs = with_previous(staged).where("has_previous")

    def tagged(arr: str, side: int) -> Column:
        return F.transform(
            arr,
            lambda c: F.struct(
                F.lit(side).alias("side"), c["column_name"].alias("column_name"), c["data_type"].alias("data_type")
            ),
        )

    pair = [*TABLE, "run_id", "record_number", "previous_run_id"]
    sides = recs.select(*pair, F.explode(F.concat(tagged("columns", 1), tagged("previous_columns", 0))).alias("e"))
    per_column = sides.groupBy(*pair, F.col("e.column_name").alias("column_name")).agg(
        F.max(F.when(F.col("e.side") == 1, F.col("e.data_type"))).alias("new_type"),
        F.max(F.when(F.col("e.side") == 0, F.col("e.data_type"))).alias("old_type"),
        F.max(F.col("e.side") == 1).alias("in_new"),
        F.max(F.col("e.side") == 0).alias("in_old"),
    )
    new, old = F.col("new_type"), F.col("old_type")
    differs = new != old
    if normalise_vocabulary:
        same_vocabulary = new.endswith(")") == old.endswith(")")
        differs = F.when(same_vocabulary, differs).otherwise(type_family(new) != type_family(old))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "dropped").when(differs, "retyped")
    return per_column.select(
        *TABLE,
        "run_id",
        "previous_run_id",
        change.alias("change"),
        "column_name",
        F.when(F.col("in_old"), F.col("old_type")).alias("old_type"),
        F.when(F.col("in_new"), F.col("new_type")).alias("new_type"),
    ).where(F.col("change").isNotNull())


def stale_tables(staged: DataFrame, as_of, threshold_days: float = 30) -> DataFrame:
    """Tables whose latest freshness is older than ``as_of`` minus the threshold.

    last_updated is read as a time (a date is midnight, a blank may stand in
    for ``T``); unreadable or null text leaves the table out.
    """
    latest = latest_records(staged, "last_updated")
    t = parse_iso_time(F.col("last_updated"))
    as_of_ts = as_of_timestamp(as_of)
    cutoff = as_of_ts - timedelta(days=threshold_days)
    age = F.timestamp_diff("MICROSECOND", t, ntz_literal(as_of_ts))
    return latest.select(*TABLE, t.alias("last_updated_time"), (age / F.lit(3.6e9)).alias("age_hours")).where(
        F.col("last_updated_time") < ntz_literal(cutoff)
    )


def table_lifecycle(staged: DataFrame, as_of, window_days: float = 14) -> DataFrame:
    """Per table: first and last staging time, distinct runs, and status
    (gone, new or current) relative to ``as_of`` minus the window."""
    horizon = ntz_literal(as_of_timestamp(as_of) - timedelta(days=window_days))
    per_table = staged.groupBy(*TABLE).agg(
        F.min("staged_at").alias("first_staged_at"),
        F.max("staged_at").alias("last_staged_at"),
        F.count_distinct("run_id").alias("runs"),
    )
    status = (
        F.when(F.col("last_staged_at") < horizon, "gone")
        .when(F.col("first_staged_at") >= horizon, "new")
        .otherwise("current")
    )
    return per_table.withColumn("status", status)


def staged_listing(staged: DataFrame) -> DataFrame:
    """Distinct records flattened to one row per record and column."""
    recs = staged.distinct()
    return recs.select(
        "run_id", *TABLE, "row_count", "last_updated", F.posexplode("columns").alias("_pos", "_col")
    ).select(
        "run_id",
        *TABLE,
        "row_count",
        "last_updated",
        (F.col("_pos") + 1).cast("int").alias("column_position"),
        F.col("_col.column_name").alias("column_name"),
        F.col("_col.data_type").alias("data_type"),
    )


def validation_reason(staged: DataFrame) -> Column:
    """The first rule a staged record breaks, or null when it passes:
    null_field, negative_count, bad_time, empty_columns."""
    time_ok = parse_iso_time(F.col("last_updated"), allow_blank_separator=False, strict_fraction=True).isNotNull()
    return (
        F.when(F.col("row_count").isNull() | F.col("last_updated").isNull(), "null_field")
        .when(F.col("row_count") < 0, "negative_count")
        .when(~time_ok, "bad_time")
        .when(F.size("columns") == 0, "empty_columns")
    )


def largest_tables(staged: DataFrame, k: int = 20) -> DataFrame:
    """The k tables with the most rows in their latest record, ranked from 1;
    ties go to database_name, then table_name, ascending."""
    latest = latest_records(staged, "row_count").where(F.col("row_count").isNotNull())
    order = [F.col("row_count").desc(), F.col("database_name").asc(), F.col("table_name").asc()]
    top = latest.select(*TABLE, "row_count").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *TABLE, "row_count"
    )


def emptied_tables(staged: DataFrame) -> DataFrame:
    """Record pairs where a table went from a positive row count to none,
    with the table's row count in its latest record (latest_count)."""
    drops = row_count_growth(staged).where((F.col("row_count") == 0) & (F.col("previous_count") > 0))
    latest = latest_records(staged, "row_count").select(*TABLE, F.col("row_count").alias("latest_count"))
    return drops.join(latest, on=TABLE, how="left").select(
        *TABLE, "run_id", "previous_run_id", "previous_count", "latest_count"
    )


def type_change_summary(staged: DataFrame) -> DataFrame:
    """How often each (old_type, new_type) change occurs between consecutive
    records, and in how many distinct tables."""
    retyped = schema_drift(staged).where(F.col("change") == "retyped")
    per_table = retyped.groupBy("old_type", "new_type", *TABLE).agg(F.count(F.lit(1)).alias("_n"))
    return per_table.groupBy("old_type", "new_type").agg(
        F.sum("_n").cast("bigint").alias("changes"), F.count(F.lit(1)).alias("tables")
    )
