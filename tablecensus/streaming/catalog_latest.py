"""Keep the current catalog up to date while staged records stream in.

Staged records arrive as appended files.  Each micro-batch is merged into the
current catalog, which keeps, per table, the greatest record by (run_id,
staged_at): a record arriving after a newer one for the same table never wins
and exact repeats change nothing.  A batch rewrites only the buckets of the
catalog that hold its tables, and leaves one manifest.  The stream itself has no state, so the checkpoint makes a stopped
stream resume where it stopped, and a replayed batch finds its version
already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecensus.model import STAGED_SCHEMA
from tablecensus.operators.history import RECORD_FIELDS, TABLE, merge_latest
from tablecensus.plans.buckets import read_buckets, update_buckets
from tablecensus.plans.history import current_schema
from tablecensus.sources.files import BatchVersions

CURRENT_COLUMNS = TABLE + RECORD_FIELDS


def _upsert(catalog_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = BatchVersions(spark, catalog_root)
        if versions.applied(batch_id):
            return
        update_buckets(batch.select(*CURRENT_COLUMNS), TABLE, merge_latest, root=catalog_root,
                       previous=versions.latest(), manifest=versions.new_path(batch_id))

    return apply


def maintain_latest_catalog(
    spark: SparkSession,
    landing_dir: str,
    catalog_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    schema: StructType = STAGED_SCHEMA,
) -> DataFrame:
    """Process every staged-record file now in ``landing_dir`` into the current
    catalog under ``catalog_root`` and return the current catalog.  Call again
    with the same checkpoint to pick up files that arrived since."""
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (
        records.writeStream
        .foreachBatch(_upsert(catalog_root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = BatchVersions(spark, catalog_root).latest()
    if latest is None:
        return spark.createDataFrame([], current_schema())
    return read_buckets(spark, latest, current_schema())


def start_latest_catalog_stream(
    spark: SparkSession,
    landing_dir: str,
    catalog_root: str,
    checkpoint_dir: str,
    every: str = "1 minute",
    files_per_batch: int = 100,
    schema: StructType = STAGED_SCHEMA,
):
    """Run the upsert continuously, one micro-batch per ``every``; returns the
    StreamingQuery.  Read the current catalog with
    ``read_buckets(spark, BatchVersions(spark, catalog_root).latest(), current_schema())``."""
    records = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return (
        records.writeStream
        .foreachBatch(_upsert(catalog_root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every)
        .start()
    )
