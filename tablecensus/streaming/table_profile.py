"""Keep one table's profile current while its rows stream in as files.

The profile is the running row count, the greatest freshness value and the
number of late rows: rows whose time is earlier than the greatest time of
any row that arrived before them.  No row is dropped for being late.

"Arrived before" follows file order, so each micro-batch computes a prefix
maximum without gathering the batch into one task: rows are grouped into
segments (one file split each, at most one read partition), each segment's
maximum is taken, a running maximum over the few segment maxima gives what
came before each segment, and a window inside each segment finishes the job.
The profile so far is kept as one small version per batch, so a restarted
stream neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecensus.functions.identifiers import spark_column
from tablecensus.functions.timefmt import iso_literal, iso_text
from tablecensus.sources.files import BatchVersions

SEGMENT = ["_file_time", "_file_path", "_block_start"]


def late_flags(rows: DataFrame, ts: str, before) -> DataFrame:
    """Rows with ``_late``: the row's time is below the greatest time before
    it in file order (``before`` holds the greatest time of earlier batches)."""
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    seg_max = rows.groupBy(*SEGMENT).agg(F.max(ts).alias("_seg_max"))
    in_order = Window.orderBy(*SEGMENT)
    # Rows are sorted by their segment's number, which is far shorter than its file's path.
    segments = seg_max.select(*SEGMENT, F.row_number().over(in_order).alias("_segment"),
                              F.max("_seg_max").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_seg"))
    in_segment = Window.partitionBy("_segment").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(F.broadcast(segments), on=SEGMENT, how="left")
    prior = F.greatest(before, F.col("_before_seg"), F.max(ts).over(in_segment))
    return joined.withColumn("_late", F.col(ts).isNotNull() & prior.isNotNull() & (F.col(ts) < prior))


def _state_schema(ts_type) -> StructType:
    return StructType(
        [
            StructField("table_name", StringType()),
            StructField("row_count", LongType()),
            StructField("max_time", ts_type),
            StructField("late_rows", LongType()),
        ]
    )


def _apply(state_root: str, table_name: str, ts: str, ts_type):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = BatchVersions(spark, state_root)
        if versions.applied(batch_id):
            return
        previous = versions.latest()
        prev = (
            spark.read.parquet(previous).select("row_count", "late_rows", F.col("max_time").cast("string").alias("max_time")).first()
            if previous
            else None
        )
        # The earlier maximum travels as its text, which casts back to the same
        # value whatever the session or Python time zone.
        before = F.lit(prev["max_time"] if prev else None).cast("string").cast(ts_type)
        flagged = late_flags(batch, ts, before)
        stats = flagged.agg(
            F.count(F.lit(1)).alias("n"), F.max(ts).alias("m"), F.count_if("_late").alias("late")
        )
        update = stats.select(
            F.lit(table_name).alias("table_name"),
            (F.col("n") + F.lit(prev["row_count"] if prev else 0)).alias("row_count"),
            F.greatest(F.col("m"), before).alias("max_time"),
            (F.col("late") + F.lit(prev["late_rows"] if prev else 0)).alias("late_rows"),
        )
        update.coalesce(1).write.mode("errorifexists").parquet(versions.new_path(batch_id))

    return apply


def maintain_table_profile(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    timestamp_column: str,
    state_root: str,
    checkpoint_dir: str,
    as_of,
    table_name: str,
    files_per_batch: int = 100,
) -> DataFrame:
    """Profile every row file now in ``landing_dir`` into the running profile
    and return it: table_name, row_count, last_updated (ISO text, or
    ``as_of``'s when there is no time yet) and late_rows."""
    ts_type = schema[timestamp_column].dataType
    rows = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(
            spark_column(timestamp_column).alias("_ts"),
            F.col("_metadata.file_modification_time").alias("_file_time"),
            F.col("_metadata.file_path").alias("_file_path"),
            F.col("_metadata.file_block_start").alias("_block_start"),
        )
    )
    query = (
        rows.writeStream.foreachBatch(_apply(state_root, table_name, "_ts", ts_type))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = BatchVersions(spark, state_root).latest()
    fallback = F.lit(iso_literal(as_of))
    if latest is None:
        state = spark.createDataFrame([(table_name, 0, None, 0)], _state_schema(ts_type))
    else:
        state = spark.read.parquet(latest)
    return state.select(
        "table_name",
        "row_count",
        F.coalesce(iso_text(F.col("max_time"), ts_type), fallback).alias("last_updated"),
        "late_rows",
    )
